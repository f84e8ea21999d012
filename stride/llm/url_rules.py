"""Allow and block lists for URLs, matched by their longest rule.

The rules form a trie: host labels from the right, then path segments. One
walk down it meets every rule that fits a URL. The trie is sent to each task,
so it must fit there; ``MAX_RULES`` is checked when it is built.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

#: Rules that a broadcast trie may hold: about 1 GB of memory in a Python worker.
MAX_RULES = 2_000_000


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A to Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


class UrlRules:
    """A trie of rules like ``example.org/docs/``, each an allow or a block entry.

    A rule fits its host and all hosts below it, if the URL's path starts
    with the rule's. The longest fitting rule decides; of an allow and a
    block entry of the same text, the block entry stays.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]) -> None:
        self.root: dict = {}
        count = 0
        for rule, verdict in sorted(rules):
            count += 1
            if count > MAX_RULES:
                raise ValueError(f"more than {MAX_RULES} URL rules; join them as a table instead")
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            *whole, rest = (slash + path).split("/")
            node = node.setdefault("/", {}) if whole else node
            for segment in whole[1:]:
                node = node.setdefault(segment + "/", {})
            # What a rule says after its last slash is the start of a segment, not a segment.
            node.setdefault(None, {})[rest] = (rule, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict."""
        fitting: list[tuple[str, str]] = []

        def meet(node: dict, rest: str) -> None:
            fitting.extend(found for start, found in node.get(None, {}).items() if rest.startswith(start))

        node = self.root
        for label in reversed(host.split(".")) if host else ():
            node = node.get(label)
            if node is None:
                break
            meet(node, "")
            below = node.get("/") if path.startswith("/") else None
            rest = path[1:]
            while below is not None:
                meet(below, rest)
                segment, slash, rest = rest.partition("/")
                below = below.get(segment + "/") if slash else None
        return max(fitting, key=lambda found: (len(found[0]), found[0]), default=None)


def judged(host: Column, path: Column, rules: UrlRules, default: str = ALLOW) -> Column:
    """A struct of the deciding ``rule`` (null if none fits) and the ``verdict``, else ``default``."""
    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [rules.match(h or "", p or "") or (None, default) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    return judge(host, path)
