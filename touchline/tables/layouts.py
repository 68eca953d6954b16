"""Schemas and source-to-target column mappings for the fifteen published tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple

TEXT = "string"
INTEGER = "bigint"
DECIMAL = "double"


class Field(NamedTuple):
    """A published column and its source header label or JSON key."""

    label: str
    name: str
    data_type: str


@dataclass(frozen=True)
class Layout:
    """The schema of a published table. ``name_field`` is the player or club name column."""

    table_name: str
    name_field: str
    fields: tuple[Field, ...]

    def fields_of(self, data_type: str) -> list[Field]:
        """Return the fields of the given type, excluding the name field."""
        return [
            item
            for item in self.fields
            if item.data_type == data_type and item.name != self.name_field
        ]

    @property
    def names(self) -> list[str]:
        return [item.name for item in self.fields]

    @property
    def statistics(self) -> list[str]:
        """The numeric column names, integers first."""
        return [item.name for item in self.fields_of(INTEGER) + self.fields_of(DECIMAL)]


@dataclass(frozen=True)
class PageLayout(Layout):
    """The schema and parsing rules of a table extracted from a statistics page.

    The page must contain all ``dropped`` and ``required`` labels. Player tables resolve fields by
    label, with duplicate labels disambiguated as ``X``, ``X1``, ``X2``. Club tables resolve fields
    ``by_position``, so their labels only describe the usual header. ``one_row_per_name``
    deduplicates players who are listed once per club, keeping the first row.
    """

    page: str
    table_idx: int
    dropped: tuple[str, ...]
    required: tuple[str, ...] = ()
    by_position: bool = False
    one_row_per_name: bool = True
    other_spellings: Mapping[str, str] = field(default_factory=dict)
    is_excerpt: bool = False

    def only(self, *names: str) -> PageLayout:
        """Project this player layout to the name field and the given fields, so unused cells are pruned."""
        fields = tuple(
            item for item in self.fields if item.name in (self.name_field, *names)
        )
        return replace(self, fields=fields, is_excerpt=True)


def _field_factory(data_type: str):
    def make_field(label: str, name: str | None = None) -> Field:
        return Field(label, name or label, data_type)

    return make_field


text = _field_factory(TEXT)
integer = _field_factory(INTEGER)
decimal = _field_factory(DECIMAL)

# Labels dropped from the club tables.
_CLUB_DETAILS = ("# Pl", "Age", "Poss", "MP", "Starts", "Min", "90s", "PKatt")
# Labels common to every page, dropped from all player tables except the standard one.
_PLAYER_DETAILS = ("Rk", "Nation", "Pos", "Squad", "Age", "Born", "90s", "Matches")


def _club_layout(
    table_name: str, table_idx: int, dropped: tuple[str, ...], *fields: Field
) -> PageLayout:
    columns = (text("Squad", "Team"), *fields)
    return PageLayout(
        table_name,
        "Team",
        columns,
        "stats",
        table_idx,
        dropped,
        by_position=True,
        one_row_per_name=False,
    )


def _player_layout(
    table_name: str, page: str, dropped: tuple[str, ...], *fields: Field, **options
) -> PageLayout:
    return PageLayout(
        table_name,
        "Player",
        (text("Player"), *fields),
        page,
        2,
        dropped,
        ("Player",),
        **options,
    )


# Table definitions: source labels mapped to published column names, in column order.

FANTASY_PLAYERS = Layout(
    "players_fpl",
    "player",
    (
        integer("id"),
        integer("element_type"),
        text("first_name"),
        text("second_name"),
        text("photo"),
        integer("team"),
        text("web_name"),
        text("points_per_game"),
        decimal("now_cost"),
        integer("clean_sheets"),
        text("player"),
        text("position"),
        text("team_name"),
    ),
)

SEASON_PLAYERS = Layout(
    "players_understat",
    "player_name",
    (
        text("id"),
        text("player_name"),
        text("games"),
        text("time"),
        text("goals"),
        text("xG"),
        text("assists"),
        text("xA"),
        text("shots"),
        text("key_passes"),
        text("yellow_cards"),
        text("red_cards"),
        text("position"),
        text("team_title"),
        text("npg"),
        text("note"),
    ),
)

TEAM_STANDARD = _club_layout(
    "teamstandard",
    0,
    _CLUB_DETAILS,
    integer("Gls", "Goals"),
    integer("Ast", "Assists"),
    integer("G-PK", "npGoals"),
    integer("PK", "Penalties"),
    integer("CrdY", "CardsYellow"),
    integer("CrdR", "CardsRed"),
    decimal("Gls1", "Goals90"),
    decimal("Ast1", "Assists90"),
    decimal("G+A", "GI90"),
    decimal("G-PK1", "npGoals90"),
    decimal("G+A-PK", "npGI90"),
    decimal("xG"),
    decimal("npxG"),
    decimal("xA"),
    decimal("npxG+xA", "npxGI"),
    decimal("xG1", "xG90"),
    decimal("xA1", "xA90"),
    decimal("xG+xA", "xGI90"),
    decimal("npxG1", "npxG90"),
    decimal("npxG+xA1", "npxGI90"),
)

OPPONENT_STANDARD = _club_layout(
    "opponentstandard",
    1,
    (*_CLUB_DETAILS, "xA"),
    integer("Gls", "Goals"),
    integer("Ast", "Assists"),
    integer("G-PK", "npGoals"),
    integer("PK", "Penalties"),
    integer("CrdY", "CardsYellow"),
    integer("CrdR", "CardsRed"),
    decimal("Gls1", "Goals90"),
    decimal("Ast1", "Assists90"),
    decimal("G+A", "GI90"),
    decimal("G-PK1", "npGoals90"),
    decimal("G+A-PK", "npGIc90"),
    decimal("xG", "xGc"),
    decimal("npxG", "npxGc"),
    decimal("npxG+xA", "npxGIc"),
    decimal("xG1", "xGc90"),
    decimal("xG+xA", "xGIc90"),
    decimal("npxG1", "npxGc90"),
    decimal("npxG+xA1", "npxGIc90"),
)

PLAYER_STANDARD = _player_layout(
    "playerstandard",
    "stats",
    ("Rk", "Squad", "Born", "Matches"),
    text("Nation"),
    text("Pos"),
    text("Age"),
    integer("MP"),
    integer("Starts"),
    integer("Min"),
    decimal("90s", "Nineties"),
    integer("Gls", "Goals"),
    integer("Ast", "Assists"),
    integer("G-PK", "npGoals"),
    integer("PK", "Penalties"),
    integer("PKatt", "PenaltyAttempts"),
    integer("CrdY", "CardsYellow"),
    integer("CrdR", "CardsRed"),
    decimal("Gls1", "G90"),
    decimal("Ast1", "A90"),
    decimal("G+A", "GI90"),
    decimal("G-PK1", "npG90"),
    decimal("G+A-PK", "npGI90"),
    decimal("xG"),
    decimal("npxG"),
    decimal("xA"),
    decimal("npxG+xA", "npxGI"),
    decimal("xG1", "xG90"),
    decimal("xA1", "xA90"),
    decimal("xG+xA", "xGI90"),
    decimal("npxG1", "npxG90"),
    decimal("npxG+xA1", "npxGI90"),
)

PLAYER_MISC = _player_layout(
    "playersMisc",
    "misc",
    (*_PLAYER_DETAILS, "CrdY", "CrdR", "2CrdY", "Crs", "Int", "TklW"),
    integer("Fls", "FoulsCommitted"),
    integer("Fld", "FoulsDrawn"),
    integer("Off", "Offsides"),
    integer("PKwon", "PenaltiesWon"),
    integer("PKcon", "PenaltiesConceded"),
    integer("OG", "OwnGoals"),
    integer("Recov", "BallsRecovered"),
    integer("Won", "AerialsWon"),
    integer("Lost", "AerialsLost"),
    decimal("Won%", "AerialPercentage"),
)

PLAYER_PLAYING_TIME = _player_layout(
    "playingtime",
    "playingtime",
    (*_PLAYER_DETAILS, "MP", "Min", "Starts", "Compl", "PPM"),
    integer("Mn/MP", "MinsPerMatch"),
    decimal("Min%", "MinsPercentage"),
    integer("Mn/Start", "MinsPerStart"),
    integer("Subs"),
    integer("Mn/Sub", "MinsPerSub"),
    integer("unSub", "Benched"),
    integer("onG", "TeamGonPitch"),
    integer("onGA", "TeamGConPitch"),
    integer("+/-", "TeamG_minus_TeamGConPitch"),
    decimal("+/-90", "TeamG_minus_TeamGConPitch90"),
    decimal("On-Off", "TeamGonPitch_minus_TeamGNotonPitch90"),
    decimal("onxG", "xTeamGonPitch"),
    decimal("onxGA", "xTeamGConPitch"),
    decimal("xG+/-", "xTeamG_minus_xTeamGConPitch"),
    decimal("xG+/-90", "xTeamG_minus_xTeamGConPitch90"),
    decimal("On-Off1", "xTeamGonPitch_minus_xTeamGNotonPitch90"),
)

PLAYER_DEFENSE = _player_layout(
    "defensivestats",
    "defense",
    _PLAYER_DETAILS,
    integer("Tkl", "TackledPlayers"),
    integer("TklW", "TacklesWinBall"),
    integer("Def 3rd", "TacklesDefThird"),
    integer("Mid 3rd", "TacklesMidThird"),
    integer("Att 3rd", "TacklesAttThird"),
    integer("Tkl1", "DriblersTackled"),
    integer("Att", "Dribbles_plus_TacklesLost"),
    decimal("Tkl%", "DribblersTackledPercentage"),
    integer("Past", "DribbledPast"),
    integer("Press", "Presses"),
    integer("Succ", "PressesSuccessful"),
    decimal("%", "PressesSuccessfulPercentage"),
    integer("Def 3rd1", "PressesDefThird"),
    integer("Mid 3rd1", "PressesMidThird"),
    integer("Att 3rd1", "PressesAttThird"),
    integer("Blocks", "BlockedBall"),
    integer("Sh", "BlockedShots"),
    integer("ShSv", "BlockedSoT"),
    integer("Pass", "BlockedPasses"),
    integer("Int", "Interceptions"),
    integer("Tkl+Int", "Tackles_plus_Interceptions"),
    integer("Clr", "Clearances"),
    integer("Err", "ErrortoShot"),
)

PLAYER_SHOOTING = _player_layout(
    "shootingstats",
    "shooting",
    (*_PLAYER_DETAILS, "Gls", "PK", "PKatt", "xG", "npxG"),
    integer("Sh", "ShotsTotal"),
    integer("SoT"),
    decimal("SoT%", "SoTPercentage"),
    decimal("Sh/90", "Shots90"),
    decimal("SoT/90", "SoT90"),
    decimal("G/Sh", "GoalsPerShot"),
    decimal("G/SoT", "GoalsPerSoT"),
    decimal("Dist", "ShotDistanceAverage"),
    integer("FK", "FKShot"),
    decimal("npxG/Sh", "npxGPerShot"),
    decimal("G-xG", "G_minus_xG"),
    decimal("np:G-xG", "npG_minus_npxG"),
)

PLAYER_CREATION = _player_layout(
    "creativestats",
    "gca",
    _PLAYER_DETAILS,
    integer("SCA", "ChancesCreated"),
    decimal("SCA90", "ChancesCreated90"),
    integer("PassLive", "LivePasstoShot"),
    integer("PassDead", "DeadPasstoShot"),
    integer("Drib", "DribbletoShot"),
    integer("Sh", "ShottoShot"),
    integer("Fld", "FoulstoShot"),
    integer("Def", "DefensiveActiontoShot"),
    integer("GCA", "BigChancesCreated"),
    decimal("GCA90", "BigChancesCreated90"),
    integer("PassLive1", "LivePasstoGoal"),
    integer("PassDead1", "DeadPasstoGoal"),
    integer("Drib1", "DribbletoGoal"),
    integer("Sh1", "ShottoGoalShot"),
    integer("Fld1", "FoultoGoal"),
    integer("Def1", "DefensiveActiontoGoal"),
)

PLAYER_PASSING = _player_layout(
    "passingstats",
    "passing",
    (*_PLAYER_DETAILS, "Ast", "xA"),
    integer("Cmp", "PassesCompletedTotal"),
    integer("Att", "PassesAttempted"),
    decimal("Cmp%", "PassCompletedPercentage"),
    integer("TotDist", "PassDistanceTotal"),
    integer("PrgDist", "PassDistanceProgressive"),
    integer("Cmp1", "PassCompletedShort"),
    integer("Att1", "PassAttemptedShort"),
    decimal("Cmp%1", "PassCompletedShortPercentage"),
    integer("Cmp2", "PassCompletedMedium"),
    integer("Att2", "PassAttemptedMedium"),
    decimal("Cmp%2", "PassCompletedMediumPercentage"),
    integer("Cmp3", "PassCompletedLong"),
    integer("Att3", "PassAttemptedLong"),
    decimal("Cmp%3", "PassCompletedLongPercentage"),
    decimal("A-xA", "A_minus_xA"),
    integer("KP", "KeyPasses"),
    integer("1/3", "PassIntoAttThird"),
    integer("PPA", "PassCompleted18Yard"),
    integer("CrsPA", "CrossesCompleted18Yard"),
    integer("Prog", "PassProgressive"),
)

PLAYER_PASS_TYPES = _player_layout(
    "passtypestats",
    "passing_types",
    (*_PLAYER_DETAILS, "Att", "Cmp"),
    integer("Live", "PassLiveBall"),
    integer("Dead", "PassDeadBall"),
    integer("FK", "PassFreeKick"),
    integer("TB", "PassDefensive"),
    integer("Press", "PassUnderPress"),
    integer("Sw", "PassWide"),
    integer("Crs", "Crosses"),
    integer("CK", "Corners"),
    integer("In", "CornersIn"),
    integer("Out", "CornersOut"),
    integer("Str", "CornersStraight"),
    integer("Ground", "PassGround"),
    integer("Low", "PassLow"),
    integer("High", "PassHigh"),
    integer("Left", "PassAttemptLeftFoot"),
    integer("Right", "PassAttemptRightFoot"),
    integer("Head", "PassAttemptHead"),
    integer("TI", "ThrowInsTaken"),
    integer("Other"),
    integer("Off", "PasstoOffside"),
    integer("Out1", "PasstoOutbound"),
    integer("Int", "PassIntercepted"),
    integer("Blocks", "PassBlocked"),
)

PLAYER_POSSESSION = _player_layout(
    "possessionstats",
    "possession",
    _PLAYER_DETAILS,
    integer("Touches"),
    integer("Def Pen", "TouchesDefPen"),
    integer("Def 3rd", "TouchesDefThird"),
    integer("Mid 3rd", "TouchesMidThird"),
    integer("Att 3rd", "TouchesAttThird"),
    integer("Att Pen", "TouchesAttPen"),
    integer("Live"),
    integer("Succ", "DribbleSuccess"),
    integer("Att", "DribbleAttempt"),
    decimal("Succ%", "DribbleSuccessPercentage"),
    integer("#Pl", "DribbledPlayers"),
    integer("Megs", "Nutmegs"),
    integer("Carries"),
    integer("TotDist", "CarriesTotalDistance"),
    integer("PrgDist", "CarriesProgressiveDistance"),
    integer("Prog", "CarriesProgressive"),
    integer("1/3", "CarriesAtt3rd"),
    integer("CPA", "Carries18Yard"),
    integer("Mis", "FailedBallAttempt"),
    integer("Dis", "LostBallTackle"),
    integer("Targ", "PassReceiveAttempt"),
    integer("Rec", "PassReceiveSuccess"),
    decimal("Rec%", "PassReceiveSuccessPercentage"),
    integer("Prog1", "PassReceiveProgressive"),
    other_spellings={"#PI": "#Pl"},
)

KEEPER_BASIC = _player_layout(
    "keeperbasic",
    "keepers",
    (*_PLAYER_DETAILS, "MP", "Starts", "Min", "W", "D", "L"),
    integer("GA", "GC"),
    decimal("GA90", "GC90"),
    integer("SoTA"),
    integer("Saves"),
    decimal("Save%", "SoTSavePercentage"),
    integer("CS"),
    decimal("CS%", "CSPercentage"),
    integer("PKatt", "PenaltiesAgainst"),
    integer("PKA", "PenaltiesAllowed"),
    integer("PKsv", "PenaltiesSaved"),
    integer("PKm", "PenaltiesMissed"),
    decimal("Save%1", "PenaltiesSavePercentage"),
)

KEEPER_ADVANCED = _player_layout(
    "keeperadvanced",
    "keepersadv",
    (*_PLAYER_DETAILS, "GA", "PKA"),
    integer("FK", "GCFreeKick"),
    integer("CK", "GCCorner"),
    integer("OG", "GCOwnGoal"),
    decimal("PSxG", "PostShotxG"),
    decimal("PSxG/SoT", "PostShotxGPerSoT"),
    decimal("PSxG+/-", "PostShotxG_minus_GC"),
    decimal("/90", "PostShotxG_minus_GC90"),
    integer("Cmp", "PassCompleted40Y"),
    integer("Att", "PassAttempted40Y"),
    decimal("Cmp%", "PassCompleted40YPercentage"),
    integer("Att1", "PassAttemptedGoalKick"),
    integer("Thr", "ThrowsAttempted"),
    decimal("Launch%", "PassCompleted40YPercentageNoGoalKick"),
    decimal("AvgLen", "PassAvgLength"),
    integer("Att2", "GoalKickAttempted"),
    decimal("Launch%1", "GoalKick40YPercentage"),
    decimal("AvgLen1", "GoalKickAvgLength"),
    integer("Opp", "CrossesAttemptOpponentPenArea"),
    integer("Stp", "CrossesAttemptOpponentPenAreaStopped"),
    decimal("Stp%", "CrossesAttemptOpponentPenAreaStoppedPercentage"),
    integer("#OPA", "DefensiveActionOutPenArea"),
    decimal("#OPA/90", "DefensiveActionOutPenArea90"),
    decimal("AvgDist", "AvgDistanceFromGoalDefensiveAction"),
)

CLUB_LAYOUTS = (TEAM_STANDARD, OPPONENT_STANDARD)
PLAYER_LAYOUTS = (
    PLAYER_STANDARD,
    PLAYER_MISC,
    PLAYER_PLAYING_TIME,
    PLAYER_DEFENSE,
    PLAYER_SHOOTING,
    PLAYER_CREATION,
    PLAYER_PASSING,
    PLAYER_PASS_TYPES,
    PLAYER_POSSESSION,
    KEEPER_BASIC,
    KEEPER_ADVANCED,
)
PAGE_LAYOUTS = (*CLUB_LAYOUTS, *PLAYER_LAYOUTS)
ALL_LAYOUTS = (FANTASY_PLAYERS, SEASON_PLAYERS, *PAGE_LAYOUTS)

PAGES = tuple(layout.page for layout in PLAYER_LAYOUTS)
