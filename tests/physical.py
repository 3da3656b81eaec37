"""Looking into physical plans."""

from collections.abc import Iterator


def get_physical_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def find_plan_nodes(frame, *names: str) -> list:
    """The nodes of a frame's physical plan that have one of ``names``."""

    def walk(node) -> Iterator:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.initialPlan())
        for at in range(node.children().size()):
            yield from walk(node.children().apply(at))

    return [
        node
        for node in walk(frame._jdf.queryExecution().executedPlan())
        if node.nodeName() in names
    ]


def get_exchange_schemas(frame, *kinds: str) -> list[str]:
    """The schema of what each exchange carries, or each node of other ``kinds``."""
    return [
        node.schema().catalogString()
        for node in find_plan_nodes(frame, "Exchange", "BroadcastExchange", *kinds)
    ]
