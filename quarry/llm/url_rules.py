"""Allow and block rules for URLs, looked up in a trie.

A rule such as ``example.com/en/`` fits a host, all its subdomains, and every path that starts
with the rule's path. Rules sit in a trie over the host's labels from the last to the first and,
below them, over path segments. The fitting rule with the most host labels decides, and among
those the one with the longest path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rules are sent to every task; more than this belong in a join on host instead.
MOST_RULES = 1_000_000

_URL = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty for null or a text without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class RuleTrie:
    """Longest-match lookup. A node is (children by label, paths); paths is a trie over segments."""

    def __init__(self, rules: dict[str, str]):
        self.root: tuple[dict, dict] = ({}, {})
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(_LOWER).split(".")):
                node = node[0].setdefault(label, ({}, {}))
            *segments, rest = (slash + path).split("/")
            paths = node[1]
            for segment in segments:
                paths = paths.setdefault(segment, {})
            # The key None holds what must follow the last full segment, longest first.
            ends = paths.setdefault(None, [])
            ends.append((rest, rule, verdict))
            ends.sort(key=lambda end: -len(end[0]))

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The deciding rule and its verdict."""
        found, node = None, self.root
        for label in reversed(host.split(".")):
            node = node[0].get(label)
            if node is None:
                break
            found = self._longest(node[1], path) or found
        return found

    @staticmethod
    def _longest(paths: dict, path: str) -> tuple[str, str] | None:
        found, at = None, 0
        while paths is not None:
            for rest, rule, verdict in paths.get(None, ()):
                if path.startswith(rest, at):
                    found = rule, verdict
                    break
            end = path.find("/", at)
            if end < 0:
                break
            paths, at = paths.get(path[at:end]), end + 1
        return found


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: key, host, path, rule and verdict (``default`` where no rule fits).

    Null URLs and texts without ``://`` have an empty host and path, which no rule fits. Repeated
    rows are judged alike, further columns are ignored, and an empty table gives an empty result.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"{len(rules)} rules are too many to send to every task")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(x) for x in batch.column("url").to_pylist()]
            found = [trie.value.match(*x) or (None, default) for x in parts]
            texts = [[x[0] for x in parts], [x[1] for x in parts],
                     [x[0] for x in found], [x[1] for x in found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array(x, pa.string()) for x in texts)],
                ["key", "host", "path", "rule", "verdict"])

    kind = pages.schema[key].dataType.simpleString()
    named = pages.select(pages[key].alias("key"), pages[url].alias("url"))
    return named.mapInArrow(
        judge, f"key {kind}, host string, path string, rule string, verdict string",
    ).withColumnRenamed("key", key)
