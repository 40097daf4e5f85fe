"""Pure Python reference implementations used to compute expected test results."""

from collections import defaultdict
from collections.abc import Iterable


def reference_email_mask(email: str | None) -> str | None:
    if email is None or "@" not in email:
        return email
    at_index = email.index("@")
    return "".join("*" if 0 < i < at_index else char for i, char in enumerate(email))


def reference_phone_mask(phone: str | None) -> str | None:
    digits = "".join(filter(str.isdecimal, phone or ""))
    visible_digits = digits[-4:] if len(digits) > 4 else ""
    return visible_digits.rjust(len(digits), "*") or phone


def reference_connected_components(edges: Iterable[tuple]) -> list[set]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    components = []
    while adjacency:
        component = set()
        frontier = {next(iter(adjacency))}
        while frontier:
            component |= frontier
            frontier = set().union(*map(adjacency.pop, frontier)) - component
        components.append(component)
    return components
