"""Helpers that measure how much data a query read, using its executed plan's metrics."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and count the rows output by its file scans."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    scans = [
        node
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_parsed_documents(df: DataFrame) -> int:
    """Run a query and count the JSON documents it parsed."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    parsers = [node for node in nodes if "from_json" in node.simpleString(1000)]
    return sum(parser.metrics().apply("numOutputRows").value() for parser in parsers)


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _walk_plan(plan.plan())
    else:
        yield plan
        for index in range(plan.children().size()):
            yield from _walk_plan(plan.children().apply(index))
