"""Streaming jobs that maintain tables from the fantasy and season feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    inline,
    max_by,
    sequence,
    struct,
)

from touchline.functions.measures import MICROS_PER_DAY, MICROS_PER_MINUTE, time_bucket
from touchline.functions.names import fold
from touchline.operators.rows import keep_first
from touchline.operators.sequences import with_previous
from touchline.operators.skew import salted_join
from touchline.sinks.batches import BatchLog, IndexedLog, KeyedTable
from touchline.sinks.tables import SeasonTable
from touchline.sources.archive import (
    SCOPE_COLUMNS,
    SEASON_KEYS,
    is_usable,
    union_all,
    decode_usable_fetches,
)
from touchline.streaming.job import StreamJob
from touchline.tables.fantasy import (
    explode_fantasy_rows,
    fantasy_sheets,
    deduplicate_by_id,
)
from touchline.tables.season import explode_season_sheets, season_sheets
from touchline.tables.sheets import filter_valid_sheets

PAIRING_GAP_MICROS = 10 * MICROS_PER_MINUTE


class FantasyLatest(StreamJob):
    """Maintains the rows of the latest valid fantasy feed per league and season. Only that feed is kept in state."""

    sources = ("fantasy",)
    output_mode = "update"

    @property
    def table(self) -> SeasonTable:
        schema = (
            "run_id bigint, league string, season int, snapshot date, doc_id bigint, id bigint, player string, "
            "position string, team_name string, now_cost double, points_per_game string"
        )
        return SeasonTable(self.spark, f"{self.folder}/table", schema)

    def transform(self, deliveries: DataFrame) -> DataFrame:
        player_struct = "(row.id, row.player, row.position, row.team_name, row.now_cost, row.points_per_game)"
        feed = expr(
            f"(run_id, snapshot, doc_id, transform(`rows`, row -> {player_struct}) AS players)"
        )
        latest_feed = max_by(feed, struct("snapshot", "fetched_at", "doc_id"))
        return (
            filter_valid_sheets(fantasy_sheets(deliveries.filter(is_usable())))
            .groupBy(*SEASON_KEYS)
            .agg(latest_feed.alias("feed"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.replace_seasons(
            batch.select(*SEASON_KEYS, "feed.*").select(
                *SCOPE_COLUMNS, "doc_id", inline("players")
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()


class PriceChanges(StreamJob):
    """Tracks every fantasy price change in fetch-time order.

    All observed prices are stored. Each batch recomputes a player's changes only for the affected
    time range, plus one observation on either side, and retracts changes that are no longer valid.
    """

    sources = ("fantasy",)
    _PLAYER = (*SEASON_KEYS, "id")
    _COLUMNS = "league string, season int, id bigint, doc_id bigint, snapshot date"

    @property
    def _observations(self) -> IndexedLog:
        return self.indexed_log(
            "observations",
            f"{self._COLUMNS}, fetched_at timestamp, now_cost double",
            SEASON_KEYS,
        )

    @property
    def _changes(self) -> KeyedTable:
        return self.keyed_table(
            "changes",
            f"{self._COLUMNS}, old_cost double, new_cost double",
            ["doc_id", "id"],
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        players = explode_fantasy_rows(
            deduplicate_by_id(decode_usable_fetches(batch, fantasy_sheets))
        )
        prices = players.select(
            *self._PLAYER, "doc_id", "snapshot", "fetched_at", "now_cost"
        )
        affected = self._surroundings(
            self._observations.write(prices.filter("now_cost IS NOT NULL"), batch_id),
            batch_id,
        )
        day_bucket = time_bucket(col("fetched_at"), MICROS_PER_DAY)
        lagged = with_previous(
            affected, self._PLAYER, ["moment"], day_bucket, ["now_cost"]
        ).filter("side >= 0")
        # Retract an earlier change that is no longer valid by upserting it with equal old and new prices.
        changes = lagged.filter(
            f"now_cost <> previous.now_cost OR batch < {batch_id}"
        ).selectExpr(
            *self._PLAYER,
            "doc_id",
            "snapshot",
            "previous.now_cost AS old_cost",
            "now_cost AS new_cost",
        )
        self._changes.upsert(changes, batch_id)

    def _surroundings(self, observations: DataFrame, batch_id: int) -> DataFrame:
        """Return observations in each player's time range for this batch (``side`` 0), plus one on either side."""
        order_key = struct("fetched_at", "doc_id")
        new_rows = observations.filter(col("batch") == batch_id)
        bounds = new_rows.groupBy(*self._PLAYER).agg(
            F.min(order_key).alias("first"), F.max(order_key).alias("last")
        )
        tagged = (
            salted_join(
                observations.withColumn("moment", order_key),
                bounds,
                self._PLAYER,
                row_key=["doc_id"],
            )
            .selectExpr(
                "*",
                "CASE WHEN moment < first THEN -1 WHEN moment > last THEN 1 ELSE 0 END AS side",
            )
            .selectExpr(
                "* EXCEPT (first, last)", "IF(side = 0, doc_id, NULL) AS inner_doc_id"
            )
        )
        nearest_first = [expr("IF(side < 0, moment, NULL)").desc(), "moment", "batch"]
        return keep_first(
            tagged, ["side", "inner_doc_id"], nearest_first, scope=self._PLAYER
        )

    def result(self) -> DataFrame:
        return self._changes.read().filter("old_cost <> new_cost")


class FeedPairing(StreamJob):
    """Joins players across fantasy and season feeds fetched by the same run within ten minutes of each other.

    A match can arrive arbitrarily late, so records are buffered in a table instead of the state store.
    Each batch reads back only the earlier batches that contain its runs.
    """

    sources = ("fantasy", "season")

    @property
    def _records(self) -> IndexedLog:
        schema = (
            "source string, run_id bigint, doc_id bigint, fetched_at timestamp, folded string, "
            "fantasy_id bigint, now_cost double, feed_id string, goals string, xG string"
        )
        return self.indexed_log("records", schema, ["run_id"])

    @property
    def _pairs(self) -> BatchLog:
        schema = (
            "run_id bigint, fantasy_doc_id bigint, season_doc_id bigint, folded string, "
            "fantasy_id bigint, now_cost double, feed_id string, goals string, xG string"
        )
        return self.batch_log("pairs", schema)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        buffered = self._records.write(self._unambiguous_records(batch), batch_id)
        candidates = buffered.join(
            buffered.filter(col("batch") == batch_id), ["run_id", "folded"], "semi"
        )
        # Deduplicate redelivered records, keeping the one from the earliest batch.
        records = keep_first(candidates, ["source", "doc_id", "folded"], ["batch"])
        bucket = time_bucket(col("fetched_at"), PAIRING_GAP_MICROS)
        fantasy = records.filter("source = 'fantasy'").withColumn("slot", bucket)
        season = records.filter("source = 'season'").withColumn(
            "slot", explode(sequence(bucket - 1, bucket + 1))
        )
        pairs = (
            fantasy.alias("f")
            .join(season.alias("s"), ["run_id", "folded", "slot"])
            .filter(
                f"abs(unix_micros(f.fetched_at) - unix_micros(s.fetched_at)) <= {PAIRING_GAP_MICROS}"
            )
            .filter(f"greatest(f.batch, s.batch) = {batch_id}")
            .selectExpr(
                "run_id",
                "f.doc_id AS fantasy_doc_id",
                "s.doc_id AS season_doc_id",
                "folded",
                "f.fantasy_id",
                "f.now_cost",
                "s.feed_id",
                "s.goals",
                "s.xG",
            )
        )
        self._pairs.write(pairs, batch_id)

    @staticmethod
    def _unambiguous_records(fetches: DataFrame) -> DataFrame:
        """Return records whose normalized name is non-empty and unique within their document."""
        document_columns = ("source", "run_id", "doc_id", "fetched_at")
        fantasy = explode_fantasy_rows(
            decode_usable_fetches(fetches.filter("source = 'fantasy'"), fantasy_sheets)
        ).selectExpr(
            *document_columns, "player AS name", "id AS fantasy_id", "now_cost"
        )
        season = explode_season_sheets(
            decode_usable_fetches(fetches.filter("source = 'season'"), season_sheets)
        ).selectExpr(
            *document_columns, "player_name AS name", "id AS feed_id", "goals", "xG"
        )
        name_count = count_if(col("folded") != "").over(
            Window.partitionBy("source", "doc_id", "folded")
        )
        return (
            union_all([fantasy, season])
            .withColumn("folded", fold(col("name")))
            .withColumn("bearers", name_count)
            .filter("bearers = 1")
            .drop("name", "bearers")
        )

    def result(self) -> DataFrame:
        return self._pairs.read().drop("batch")


def stream_fantasy_latest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest valid fantasy table per league and season: the streaming version of the weekly overwrite."""
    return FantasyLatest(spark, target).load(data_dir)


def stream_price_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Track fantasy price changes, correcting the history when a late-arriving feed fills a gap."""
    return PriceChanges(spark, target).load(data_dir)


def stream_feed_pairing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join fantasy prices to the same player's season-feed statistics, regardless of arrival order."""
    return FeedPairing(spark, target).load(data_dir)
