"""The language of web pages, by Bayes' rule over four kinds of evidence.

- The text: naive Bayes over hashed byte trigrams, counted in documents of known language.
- The markup's declared language, trusted as far as it agrees with the texts of the whole crawl.
- The address suffix, both as a known country code and by what other pages under it are written in.
- The host, whose other pages are smoothed toward its domain, that toward its suffix, and that toward the crawl.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.llm.addresses import (
    extract_tag_attribute,
    split_url,
    strip_html_elements,
)
from reviewtide.llm.arrays import group_sums, to_list_array
from reviewtide.llm.runtime import join_lookup, distribute_package, tree_aggregate
from reviewtide.llm.texts import TextBatch
from reviewtide.operators.scaling import materialize

TRIGRAM_HASH_BITS = 15
MAX_LANGUAGES = 256
UNDETERMINED = "und"
# How many pages' worth of belief a level of the hierarchy takes from the one above.
SMOOTHING_PAGES = 5.0
# How much likelier a country's suffix makes its main language.
SUFFIX_ODDS = 10.0
# Country-code suffixes under which one language prevails.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}
_NUM_TRIGRAM_BUCKETS = 1 << TRIGRAM_HASH_BITS
_HOST_LEVELS = "suffix", "domain", "host"


@dataclass(frozen=True)
class TrigramLanguageModel:
    """The logarithm of each hashed trigram's probability in each language: 128 KB per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> TrigramLanguageModel:
        """Count the trigrams of every ``text`` that has a ``lang``. More than ``MAX_LANGUAGES`` are an error."""
        known = docs.select(
            "text", _primary_subtag(F.col("lang")).alias("lang")
        ).filter(F.col("lang") != "")
        languages = sorted(
            row.lang for row in known.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"The lang column may name at most {MAX_LANGUAGES} languages."
            )

        def count(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
            counts = np.zeros(
                max(len(languages), 1) * (_NUM_TRIGRAM_BUCKETS + 1), np.int64
            )
            for batch in batches:
                firsts = pc.index_in(
                    batch["lang"], pa.array(languages, pa.string())
                ).to_numpy() * np.int64(_NUM_TRIGRAM_BUCKETS + 1)
                for rows, texts in TextBatch.of(batch["text"]).batches(1 << 16):
                    np.add.at(
                        counts,
                        np.repeat(firsts[rows], np.diff(texts.bounds))
                        + _hash_trigrams(texts),
                        1,
                    )
            return counts.reshape(-1, _NUM_TRIGRAM_BUCKETS + 1)[
                :, :_NUM_TRIGRAM_BUCKETS
            ]

        counts = tree_aggregate(known, count, np.add)
        # Smoothing toward all languages together lets a trigram that none has seen favour none.
        pooled = (counts.sum(axis=0) + 1) / (counts.sum() + _NUM_TRIGRAM_BUCKETS)
        own = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        table = np.pad(np.log(0.99 * own + 0.01 * pooled), ((0, 0), (0, 1))).astype(
            np.float32
        )
        return cls(languages or [UNDETERMINED], table)

    def evidence(self, column: pa.Array) -> np.ndarray:
        """The log likelihood of each text in each language, up to a constant.

        Trigrams overlap and repeat, so n of them count as only the root of n independent observations.
        """
        evidence = np.zeros((len(column), len(self.languages)))
        for rows, texts in TextBatch.of(column).batches(1 << 16):
            grams = _hash_trigrams(texts)
            sums = [
                group_sums(language.take(grams), texts.bounds, np.float64)
                for language in self.log_probabilities
            ]
            evidence[rows] = (
                np.column_stack(sums)
                / np.sqrt(np.maximum(np.diff(texts.bounds), 1))[:, None]
            )
        return evidence - evidence.max(axis=1, keepdims=True)


def identify_languages(
    pages: DataFrame,
    model: TrigramLanguageModel,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """One row per row of ``page_id``, ``url`` and ``html``: its ``language`` and the posterior ``confidence``.

    ``host``, ``declared`` and ``text_language`` show what the evidence was. A page is left out of its own priors.
    Evidence that is null, empty or names an unknown language counts for nothing, so a page with none gets the
    crawl's commonest language. Ties go to the first in the alphabet. Other columns are ignored.
    """
    distribute_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(model)
    count = len(model.languages)
    languages = F.lit(model.languages)

    @F.arrow_udf("array<double>")
    def likelihoods(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Each text's likelihoods, scaled to add up to one, or null where it has no trigram."""
        for column in columns:
            odds = np.exp(shared.value.evidence(column))
            shares = to_list_array(
                (odds / odds.sum(axis=1, keepdims=True)).ravel(),
                np.arange(len(column) + 1) * count,
            )
            yield pc.if_else(np.diff(TextBatch.of(column).bounds) >= 3, shares, None)

    host = F.regexp_replace(
        split_url(F.col("url"))["host"], r"(?s)\A.*@|\.?(:\d*)?\z", ""
    ).alias("host")
    declared = _primary_subtag(
        extract_tag_attribute(
            F.regexp_extract("html", r"(?i)<html\s[^<>]*>", 0), "(?:xml:)?lang"
        )
    )
    by_text = likelihoods(extract_main_text(F.col("html"))).alias("by_text")
    seen = materialize(
        pages.select(
            "page_id", host, F.nullif(declared, F.lit("")).alias("declared"), by_text
        )
    )

    own = F.coalesce("by_text", F.array_repeat(F.lit(0.0), count))
    backing = F.get(
        "by_text", F.array_position(languages, F.col("declared")).cast("int") - 1
    )
    crawl = seen.agg(
        _sum_elementwise(own, count),
        F.count(backing),
        F.coalesce(F.sum(backing), F.lit(0.0)),
    ).first()
    prior = F.lit([(pages + 1) / (sum(crawl[0]) + count) for pages in crawl[0]])
    # Before any page is seen, four declarations in five are believed.
    trust = (crawl[2] + 4) / (crawl[1] + 5)

    rows = join_lookup(
        seen.withColumn("own", own),
        _count_host_languages(seen, own, count),
        ["host"],
        "left",
    )
    rows = rows.withColumn("prior", prior)
    for level in _HOST_LEVELS:
        others = F.zip_with(
            f"{level}_pages",
            "own",
            lambda pages, page: F.greatest(pages - page, F.lit(0.0)),
        )
        smoothed = F.zip_with(
            others, "prior", lambda pages, above: pages + SMOOTHING_PAGES * above
        )
        rows = _with_normalized_shares(rows, "prior", F.coalesce(smoothed, "prior"))

    country = F.create_map(
        *(F.lit(item) for pair in suffix_languages.items() for item in pair)
    )
    rows = rows.withColumn(
        "country", F.try_element_at(country, F.substring_index("host", ".", -1))
    )

    def joint(language: Column, at: Column) -> Column:
        by_markup = F.when(language == F.col("declared"), trust).otherwise(
            (1 - trust) / max(count - 1, 1)
        )
        by_suffix = F.when(language == F.col("country"), SUFFIX_ODDS).otherwise(1.0)
        return (
            F.get("prior", at)
            * F.coalesce(F.get("by_text", at), F.lit(1.0))
            * by_markup
            * by_suffix
        )

    def likeliest(shares: str) -> Column:
        return F.get(
            languages, F.array_position(shares, F.array_max(shares)).cast("int") - 1
        )

    return _with_normalized_shares(
        rows, "posterior", F.transform(languages, joint)
    ).select(
        "page_id",
        likeliest("posterior").alias("language"),
        F.array_max("posterior").alias("confidence"),
        "host",
        "declared",
        likeliest("by_text").alias("text_language"),
    )


def extract_main_text(html: Column) -> Column:
    """The text of a page's articles or main part if it marks any, or else of its body, without the furniture."""
    body = strip_html_elements(html, "script", "style", "nav", "aside", "footer")
    content = F.regexp_replace(body, r"(?is)\A.*?(?=<(?:article|main)[\s>])", "")
    return F.trim(F.regexp_replace(content, r"(?:<[^<>]*+>|&#?\w++;|\s)++", " "))


def _count_host_languages(seen: DataFrame, own: Column, count: int) -> DataFrame:
    """Each host with the expected pages per language of itself, its domain and its suffix."""
    hosts = (
        seen.filter(F.col("host") != "")
        .groupBy("host")
        .agg(_sum_elementwise(own, count).alias("host_pages"))
    )
    names = {
        "domain": F.substring_index("host", ".", -2),
        "suffix": F.substring_index("host", ".", -1),
    }
    joined = hosts = materialize(hosts.withColumns(names))
    for level in names:
        pages = hosts.groupBy(level).agg(
            _sum_elementwise(F.col("host_pages"), count).alias(f"{level}_pages")
        )
        joined = join_lookup(joined, pages, [level])
    return joined


def _sum_elementwise(shares: Column, count: int) -> Column:
    return F.array(*(F.coalesce(F.sum(shares[at]), F.lit(0.0)) for at in range(count)))


def _with_normalized_shares(rows: DataFrame, name: str, amounts: Column) -> DataFrame:
    total = F.aggregate(name, F.lit(0.0), lambda so_far, amount: so_far + amount)
    # Through the generator, the sum is taken once and not again for each element.
    summed = rows.withColumn(name, amounts).withColumn(
        "total", F.explode(F.array(total))
    )
    return summed.withColumn(
        name, F.transform(name, lambda amount: amount / F.col("total"))
    )


def _primary_subtag(language: Column) -> Column:
    """``en`` for ``EN-us``."""
    return F.lower(F.regexp_extract(language, r"\A\s*([A-Za-z]*)", 1))


def _hash_trigrams(texts: TextBatch) -> np.ndarray:
    """The hashed trigram at each position. One that runs past its text's end is ``_GRAMS``, which has no weight."""
    grams = (
        (texts.lower().grams(4) << 8) * np.uint32(0x9E3779B1) >> 32 - TRIGRAM_HASH_BITS
    ).astype(np.int64)
    last = np.concatenate([texts.bounds - 1, texts.bounds - 2])
    grams[last[last >= 0]] = _NUM_TRIGRAM_BUCKETS
    return grams
