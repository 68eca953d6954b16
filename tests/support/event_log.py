"""Capture the physical plans of all actions run by a block of code from Spark's event log."""

import json
import threading
import uuid
from contextlib import contextmanager
from typing import NamedTuple


class PlanNode(NamedTuple):
    name: str
    text: str
    children: list


class EventLog:
    def __init__(self, spark, log_dir):
        self._context = spark.sparkContext
        self._file = next(log_dir.glob("local-*")).open("rb")
        self._lock = threading.Lock()
        self._plans = {}

    @contextmanager
    def recording(self):
        """Yield a list that, on exit, holds the plan of every action run by this thread or its child threads."""
        tag, plans = uuid.uuid4().hex, []
        self._plans[tag] = plans
        self._context.addJobTag(tag)
        try:
            yield plans
        finally:
            self._context.removeJobTag(tag)
        self._context._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        with self._lock:
            while (line := self._file.readline()).endswith(b"\n"):
                if b"SQLExecutionStart" in line[:100]:
                    event = json.loads(line)
                    for job_tag in self._plans.keys() & event["jobTags"]:
                        self._plans[job_tag].append(
                            Plan(
                                _parse_plan_node(event["sparkPlanInfo"]),
                                event["physicalPlanDescription"],
                            )
                        )
            self._file.seek(-len(line), 1)


class Plan:
    def __init__(self, root, description):
        self.root = root
        inputs = (
            section.split("\n")[1]
            for section in description.split("\n\n")
            if ") Exchange\n" in section
        )
        self.shuffled_columns = {
            name.split("#")[0]
            for line in inputs
            for name in line.split(": [")[-1].split(", ")
        }

    def steps(self):
        stack = [self.root]
        while stack:
            yield (node := stack.pop())
            stack += node.children

    def scale_faults(self):
        """List Cartesian products, nested loop joins and single-partition shuffles of unbounded input."""

        def is_bounded(node):
            if node.name.startswith(("WholeStageCodegen", "InputAdapter", "Project")):
                return is_bounded(node.children[0])
            return "Aggregate" in node.name or node.name == "LocalLimit"

        return [
            node.text
            for node in self.steps()
            if node.name in ("CartesianProduct", "BroadcastNestedLoopJoin")
            or (
                "SinglePartition, ENSURE_REQUIREMENTS" in node.text
                and not is_bounded(node.children[0])
            )
        ]


def _parse_plan_node(node):
    return PlanNode(
        node["nodeName"],
        node["simpleString"],
        list(map(_parse_plan_node, node["children"])),
    )
