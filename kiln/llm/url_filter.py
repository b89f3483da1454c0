"""Allow and block rules for page addresses, looked up in a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kiln.llm._store import table, with_workers

#: Rules travel to every task, so their number is bounded; larger lists belong in a join on hosts.
MAX_RULES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """``action`` is allow or block. The rule fits ``host`` and its subdomains where the path
    starts with ``path``."""

    action: str
    host: str
    path: str = "/"

    def name(self) -> str:
        return self.host + self.path


PAGE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


class Trie:
    """Nodes are dicts. Host labels lead down from the last to the first; below a host, under
    None, its paths follow segment by segment. The last segment of a rule may be cut short, so
    a path node lists such endings with their rules, the longest first."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault(None, {})
            *whole, last = rule.path.split("/")
            for segment in whole:
                node = node.setdefault(segment, {})
            endings = node.setdefault(None, [])
            endings.append((last, rule))
            endings.sort(key=lambda x: (-len(x[0]), x[1].action == "allow"))  # of equal rules, block wins

    @staticmethod
    def _path(node: dict, path: str) -> Rule | None:
        found = None
        for segment in path.split("/"):
            found = next((rule for last, rule in node.get(None, ()) if segment.startswith(last)), found)
            node = node.get(segment)
            if node is None:
                break
        return found

    def find(self, host: str, path: str) -> Rule | None:
        """The rule with the most host labels, and of those the longest path."""
        node, found = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                found = self._path(node[None], path) or found
        return found


def _matcher(trie) -> Callable[[pd.Series, pd.Series], pd.DataFrame]:
    def match(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        rules = [trie.value.find(h, p) for h, p in zip(host, path)]
        return pd.DataFrame({"rule": [r and r.name() for r in rules], "action": [r and r.action for r in rules]}, dtype=object)

    return match


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """``pages`` (with a column url) plus host, path, rule and verdict, which replace columns of
    those names.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; the path goes on from there up to ``?``, ``#`` or the end. For a null url or
    one without ``://`` both are empty. The verdict is that of the most specific rule that
    fits: the longest host first, then the longest path, and block before allow between equal
    rules. Without one the rule is null and the verdict is ``default``. Rows are kept as they are, repeated ones
    too.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to every task")
    trie = with_workers(pages).sparkSession.sparkContext.broadcast(Trie(rules))
    kind = StructType([StructField("rule", StringType()), StructField("action", StringType())])
    match = F.pandas_udf(_matcher(trie), kind)
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce("url", F.lit(""))
    named = pages.withColumns({
        "host": F.translate(F.regexp_extract(url, address, 1), upper, lower),
        "path": F.regexp_extract(url, address, 2),
    })
    judged = named.withColumn("verdict", match("host", "path"))
    return judged.withColumns({"rule": F.col("verdict.rule"), "verdict": F.coalesce("verdict.action", F.lit(default))})


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored pages the rules for hosts and languages let through."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
