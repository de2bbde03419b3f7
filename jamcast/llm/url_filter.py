"""Page filter on addresses: rules by host and path, and a model for the rest.

A rule names a host and the beginning of a path and also fits the host's
subdomains; the longest rule that fits decides.  Addresses without a rule are
judged by logistic regression on hashed character n-grams of host and path,
learned from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamcast.llm.linear import Examples, Logistic, buckets, fit_logistic

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rule to verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: Labelled addresses to learn from: a verdict, a tab and an address on each line.
LABELLED_URLS = Path(__file__).with_name("labelled_urls.tsv")


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case.  Path: from there up to ``?``, ``#`` or the end.  Both are empty
    for a null and for an address without ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    found = [F.coalesce(F.regexp_extract(F.col(url), parts, k), F.lit("")) for k in (1, 2)]
    return F.translate(found[0], UPPER, LOWER), found[1]


def grams(host: str, path: str) -> np.ndarray:
    """Buckets of the runs of 3 to 5 characters of the host and of the path."""
    # The last label and a leading "www." say nothing about the site.
    site = host.removeprefix("www.").rpartition(".")[0] or host
    marked = [("h", f".{site}."), ("p", f"{path}/")]
    return buckets(f"{k}{s[i : i + n]}".encode() for k, s in marked for n in (3, 4, 5) for i in range(len(s) - n + 1))


def split_url(url: str) -> tuple[str, str]:
    host, slash, path = url.partition("://")[2].partition("/")
    return host, slash + path


def labelled_urls(path: str | Path = LABELLED_URLS) -> list[tuple[str, str]]:
    """Verdict and address of each line of a labelled table."""
    return [tuple(line.split("\t")) for line in Path(path).read_text().splitlines() if line]


def learn_urls(labelled: Iterable[tuple[str, str]] | None = None, share: float = 0.25) -> Logistic:
    """Log odds that an address is to be blocked, from verdicts (``block``, ``allow``) and addresses.

    ``share`` is the share of all addresses expected to be unwanted; the labelled table
    may hold more.  It decides about addresses that look like none in the table.
    """
    verdicts, urls = zip(*(labelled_urls() if labelled is None else labelled))
    found = [grams(*split_url(u)) for u in urls]
    examples = Examples.of(np.array([len(x) for x in found]), np.concatenate(found))
    block = np.array(verdicts) == "block"
    model = fit_logistic(examples, block, penalty=0.3, most=8192, least_z=0.0)
    held = (block.sum() + 0.5) / (len(block) + 1)
    return replace(model, bias=model.bias + float(np.log(share / (1 - share)) - np.log(held / (1 - held))))


def fitting_rule(host: str, path: str, rules: dict[str, dict[str, str]]) -> str | None:
    """The longest rule whose host is this one or a parent of it and whose path
    begins this one; of equally long ones that with the longest host."""
    best, name = None, host
    while name:
        for start in rules.get(name, ()):
            if path.startswith(start) and (best is None or len(name + start) > len(best)):
                best = name + start
        name = name.partition(".")[2]
    return best


def judge_urls(pages: DataFrame, model: Logistic, rules: dict[str, str] = RULES, url: str = "url") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` (null if none fits), ``blocked_odds``
    (log odds by the model) and ``verdict``, ``allow`` or ``block``.

    Columns with these names are replaced.  The rules travel with the tasks,
    which suits lists of up to some hundred thousand.
    """
    by_host: dict[str, dict[str, str]] = {}
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, {})[slash + path] = verdict

    @F.pandas_udf("rule string, blocked_odds double, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            pairs = [*zip(hosts, paths, strict=True)]
            found = [fitting_rule(h, p, by_host) for h, p in pairs]
            odds = [model.log_odds(grams(h, p)) for h, p in pairs]
            told = [rules[r] if r else "block" if o > 0 else "allow" for r, o in zip(found, odds, strict=True)]
            yield pd.DataFrame({"rule": pd.Series(found, dtype=object), "blocked_odds": odds, "verdict": told})

    host, path = host_and_path(url)
    judged = pages.withColumns({"host": host, "path": path}).withColumn("_judged", judge("host", "path"))
    return judged.withColumns({c: F.col(f"_judged.{c}") for c in ("rule", "blocked_odds", "verdict")}).drop("_judged")
