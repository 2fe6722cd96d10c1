"""Read metrics from executed physical plans."""

from collections import Counter


def get_shuffle_metrics(node):
    """Return the total `rows` and compressed `bytes` written by the shuffle exchanges of a physical plan."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return get_shuffle_metrics(node.executedPlan())
    if name.endswith("QueryStage"):
        return get_shuffle_metrics(node.plan())
    node_metrics = Counter()
    children = node.children()
    if name == "Exchange":
        node_metrics["rows"] = node.metrics().apply("shuffleRecordsWritten").value()
        node_metrics["bytes"] = node.metrics().apply("shuffleBytesWritten").value()
    return sum(
        (get_shuffle_metrics(children.apply(i)) for i in range(children.size())),
        node_metrics,
    )
