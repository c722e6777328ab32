"""Helpers for reading metrics from a query's executed physical plan."""


def get_executed_plan_nodes(df, prefix):
    """Run the query and return the nodes of its final plan whose names start with `prefix`."""
    df.collect()
    matches = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith(prefix):
            matches.append(node)
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return matches


def get_metric(node, metric_name):
    return node.metrics().apply(metric_name).value()


def sum_scan_metric(df, metric_name):
    """Run the query with a fresh plan and sum a metric over its Parquet scans."""
    return sum(
        get_metric(node, metric_name)
        for node in get_executed_plan_nodes(df.select("*"), "Scan parquet")
    )
