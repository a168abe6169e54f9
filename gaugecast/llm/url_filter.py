"""Classify web pages by the keywords in their URL, with manual allow and block rules as overrides."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.rows import ascii_lower, temp_column_name, sanitize_text
from gaugecast.llm.url_terms import SOFT_TERMS, STRICT_TERMS

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An `allow` or `block` rule for paths with the prefix `path` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule can allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms that block a URL: any strict term, or `min_soft_terms` or more distinct soft terms whose total weight
    reaches `soft_limit`.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    soft_limit: float = 1.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `strict_terms`, `soft_terms` and `soft_weight` based on the `url` column.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, the vocabulary is
    applied to the full URL, percent-decoded and lowercased. A null URL, or one without `://`, has an empty host and
    path. Rows are classified independently and are not deduplicated. Existing columns with these names are
    overwritten, and all others are preserved.
    """
    url = sanitize_text("url")
    terms_col = temp_column_name("terms")
    rule_col = temp_column_name("rule")
    annotated = pages.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
            terms_col: _match_url_terms(url, vocabulary),
        }
    ).withColumn(rule_col, _match_longest_rule(rules))
    terms, rule = F.col(terms_col), F.col(rule_col)
    reaches_soft_limit = (F.size(terms["soft"]) >= vocabulary.min_soft_terms) & (
        terms["weight"] >= vocabulary.soft_limit
    )
    vocabulary_verdict = F.when(
        (F.size(terms["strict"]) > 0) | reaches_soft_limit, "block"
    ).otherwise("allow")
    return annotated.withColumns(
        {
            "rule": rule["name"],
            "verdict": F.coalesce(rule["verdict"], vocabulary_verdict),
            "strict_terms": terms["strict"],
            "soft_terms": terms["soft"],
            "soft_weight": terms["weight"],
        }
    ).drop(terms_col, rule_col)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _match_url_terms(url: Column, vocabulary: UrlVocabulary) -> Column:
    strict_terms = {term.lower() for term in vocabulary.strict}
    soft_weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}
    result_type = pa.struct(
        {
            "strict": pa.list_(pa.string()),
            "soft": pa.list_(pa.string()),
            "weight": pa.float64(),
        }
    )

    def summarize_matches(terms: set[str]) -> tuple:
        soft_matches = sorted(terms & soft_weights.keys())
        return (
            sorted(terms & strict_terms),
            soft_matches,
            round(sum(soft_weights[term] for term in soft_matches), 9),
        )

    @F.arrow_udf("strict array<string>, soft array<string>, weight double")
    def url_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict_terms | soft_weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            decoded = (unquote(text).lower() for text in urls.to_pylist())
            yield pa.array(
                [
                    summarize_matches(_find_whole_word_terms(automaton, text))
                    for text in decoded
                ],
                result_type,
            )

    return url_terms(url)


def _find_whole_word_terms(automaton: ahocorasick.Automaton, text: str) -> set[str]:
    """Return the terms that match as whole words, or as part of a word made up entirely of terms.

    For example, `sex` does not match in `sussex`, but both `cheap` and `pills` match in `cheappills`.
    """
    matches = [
        (last + 1 - len(term), last + 1, term)
        for last, term in (automaton.iter(text) if len(automaton) else ())
    ]
    valid_starts = {
        start
        for start, _, _ in matches
        if not text[max(start - 1, 0) : start].isalpha()
    }
    valid_ends = {end for _, end, _ in matches if not text[end : end + 1].isalpha()}
    for start, end, _ in matches:
        if start in valid_starts:
            valid_starts.add(end)
    for start, end, _ in reversed(matches):
        if end in valid_ends:
            valid_ends.add(start)
    return {
        term
        for start, end, term in matches
        if start in valid_starts and end in valid_ends
    }
