"""URL-based page filtering using site rules, with a weighted term blocklist as the fallback."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract, translate
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfwise.llm.blocks import sanitize_text

# Terms that indicate adult, gambling, piracy and pharma spam sites. A single strict match blocks the URL.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sexcam",
    "warez",
    "xxx",
)

# Terms that also appear on legitimate sites, weighted by signal strength.
SOFT_TERMS = {
    "adult": 1.0,
    "bet": 1.0,
    "betting": 1.0,
    "bonus": 0.5,
    "casino": 1.5,
    "cheap": 0.5,
    "crack": 1.0,
    "dating": 1.0,
    "escort": 1.5,
    "free": 0.5,
    "hookup": 1.5,
    "jackpot": 1.5,
    "nude": 1.5,
    "payday": 1.0,
    "pills": 1.5,
    "poker": 1.0,
    "replica": 1.0,
    "sex": 1.0,
    "slots": 1.0,
    "torrent": 1.0,
    "webcam": 1.0,
}

_VERDICT_SCHEMA = (
    "rule string, n_strict int, n_soft int, soft_weight double, verdict string"
)


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks URLs with any strict term, or at least ``min_soft`` distinct soft terms totalling ``min_weight`` or more."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft: int = 2
    min_weight: float = 2.0

    def automaton(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton with (term, weight) values. Strict terms have a weight of None."""
        automaton = ahocorasick.Automaton()
        for term, weight in {**self.soft, **dict.fromkeys(self.strict)}.items():
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    blocklist: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, term counts and ``verdict`` (allow or block).

    ``rules`` maps a host and path prefix, such as ``example.net/en/``, to a verdict. A rule matches URLs on its host
    or any subdomain whose path starts with the prefix. The longest matching rule takes precedence, with ties broken
    by the longer host. If no rule matches, ``rule`` is null and the blocklist determines the verdict.

    Terms are matched against the full URL, percent-decoded and lowercased, and must not be adjacent to a letter.
    ``n_strict`` and ``n_soft`` count distinct matched terms, and ``soft_weight`` sums the soft terms' weights. A null
    URL, or one without ``://``, has an empty host and path. Rows are processed independently, in a single pass with
    no shuffle.
    """
    if not all(
        "/" in rule and verdict in ("allow", "block") for rule, verdict in rules.items()
    ):
        raise ValueError("a rule maps a host with a path to 'allow' or 'block'")
    broadcast_matchers = pages.sparkSession.sparkContext.broadcast(
        (_group_rules_by_host(rules), blocklist.automaton())
    )
    min_soft = blocklist.min_soft
    min_weight = blocklist.min_weight
    result_schema = StructType.fromDDL(_VERDICT_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    def classify_url(url: str, host: str, path: str) -> tuple:
        paths_by_host, automaton = broadcast_matchers.value
        weights = dict(_match_whole_terms(automaton, unquote(url).lower())).values()
        soft_weights = [weight for weight in weights if weight is not None]
        n_strict = len(weights) - len(soft_weights)
        is_blocked = n_strict or (
            len(soft_weights) >= min_soft and sum(soft_weights) >= min_weight
        )
        fallback = (None, "block" if is_blocked else "allow")
        rule, verdict = max(
            _match_rules(paths_by_host, host, path),
            key=lambda match: len(match[0]),
            default=fallback,
        )
        return rule, n_strict, len(soft_weights), sum(soft_weights), verdict

    @arrow_udf(result_schema)
    def classify_batch(urls: pa.Array, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(classify_url, urls.to_pylist(), hosts.to_pylist(), paths.to_pylist()),
            arrow_type,
        )

    url = sanitize_text("url")
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = _ascii_lower(host)
    result = classify_batch(url, host, path)
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            **{name: result[name] for name in result_schema.names},
        }
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _group_rules_by_host(rules: Mapping[str, str]) -> dict[str, dict[str, str]]:
    paths_by_host: dict[str, dict[str, str]] = {}
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        paths_by_host.setdefault(host.lower(), {})[slash + path] = verdict
    return paths_by_host


def _match_rules(
    paths_by_host: Mapping[str, Mapping[str, str]], host: str, path: str
) -> Iterator[tuple[str, str]]:
    """Yield matching (rule, verdict) pairs, ordered from the full host to its top-level domain."""
    # A domain name has at most 127 labels, so no rule can contain more.
    labels = host.rsplit(".", 127)
    for domain in (".".join(labels[start:]) for start in range(len(labels))):
        for prefix, verdict in paths_by_host.get(domain, {}).items():
            if path.startswith(prefix):
                yield domain + prefix, verdict


def _match_whole_terms(
    automaton: ahocorasick.Automaton, url: str
) -> Iterator[tuple[str, float | None]]:
    for end_idx, (term, weight) in automaton.iter(url) if len(automaton) else ():
        start_idx = end_idx - len(term) + 1
        if not (
            url[start_idx - 1 : start_idx].isalpha()
            or url[end_idx + 1 : end_idx + 2].isalpha()
        ):
            yield term, weight
