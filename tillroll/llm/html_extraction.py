"""Extract article text from HTML pages using per-host voting on container paths.

Scoring a page in isolation is unreliable when a short article has a long comment thread. Instead,
each page votes for the path of its highest-scoring container, and a host's winning paths apply to
all of its pages. Pages are parsed map-side and only vote counts are shuffled, so even a host with
a third of all pages causes no task skew.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    trim,
)

from tillroll.llm.columns import text_or_empty
from tillroll.llm.page_outline import PageOutline
from tillroll.llm.tables import read_table
from tillroll.llm.words import chunks, limit_arrow_batch_size
from tillroll.operators.lookup import Lookup
from tillroll.sources.folders import materialize

HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
MIN_VOTES = 2
# Minimum share of a host's votes needed to win, which caps each host at 100 winning paths.
MIN_SHARE = 0.01


def extract_host(url: Column) -> Column:
    """Return the lowercase host name without ``www.``, or null if the URL has no host."""
    return nullif(regexp_extract(lower(trim(url)), HOST_PATTERN, 1), lit("")).alias(
        "host"
    )


def count_path_votes(pages: DataFrame) -> DataFrame:
    """For each ``host`` and ``path``, count its ``votes`` and the ``pages`` where it has text."""

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "html"):
            page_counts, votes = Counter(), Counter()
            for host, html in zip(chunk["host"].to_pylist(), chunk["html"].to_pylist()):
                if scores := PageOutline(html).scores():
                    page_counts.update((host, path) for path in scores)
                    votes[host, max(scores, key=scores.get)] += 1
            if page_counts:
                columns = zip(
                    *[(*key, count, votes[key]) for key, count in page_counts.items()]
                )
                yield pa.record_batch(
                    [*map(pa.array, columns)], ["host", "path", "pages", "votes"]
                )

    with_host = (
        limit_arrow_batch_size(pages).select(extract_host(col("url")), "html").dropna()
    )
    counts = with_host.mapInArrow(
        count_votes, "host string, path string, pages long, votes long"
    )
    return counts.groupBy("host", "path").agg(
        *[F.sum(c).alias(c) for c in ("pages", "votes")]
    )


def select_winning_paths(votes: DataFrame) -> DataFrame:
    """Return the ``winners`` for each ``host``, ordered by descending confidence.

    A winning path scores highest on a majority of the pages that contain it. A host with multiple
    layouts has a winner for each.
    """
    candidates = materialize(votes.filter(col("votes") > 0))
    host_totals = Lookup(
        candidates.groupBy("host").agg(F.sum("votes").alias("total")), ["host"]
    )
    n_votes, n_pages = col("votes"), col("pages")
    is_winner = (
        (n_votes >= MIN_VOTES)
        & (2 * n_votes > n_pages)
        & (n_votes >= MIN_SHARE * col("total"))
    )
    sort_key = struct(((n_pages - n_votes + 1) / (n_pages + 2)).alias("doubt"), "path")
    winners = sort_array(collect_list(sort_key))["path"].alias("winners")
    return host_totals.attach(candidates).filter(is_winner).groupBy("host").agg(winners)


def extract_articles(pages: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Extract each page's article as ``page_id``, ``url``, ``text``, ``path`` and ``agreed``.

    ``agreed`` is true if ``path`` is one of the host's ``winners``, which are computed from
    ``pages`` by default. A page with no host or no winning path falls back to its highest-scoring
    container, with ties going to the innermost. HTML that is null or has no text yields empty text
    and a null path. Rows are not deduplicated: every row votes and is returned.
    """
    if winners is None:
        winners = select_winning_paths(count_path_votes(pages))

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "html"):
            articles = map(
                _extract_article,
                chunk["html"].to_pylist(),
                chunk["winners"].to_pylist(),
            )
            text, path, agreed = zip(*articles)
            columns = {
                "text": pa.array(text),
                "path": pa.array(path, pa.string()),
                "agreed": agreed,
            }
            yield pa.record_batch(
                {"page_id": chunk["page_id"], "url": chunk["url"], **columns}
            )

    host = extract_host(col("url"))
    with_host = pages.select(
        col("page_id").cast("long"), "url", text_or_empty("html"), host
    )
    with_winners = Lookup(winners, ["host"]).attach(
        limit_arrow_batch_size(with_host), "left"
    )
    return with_winners.mapInArrow(
        extract_batches,
        "page_id long, url string, text string, path string, agreed boolean",
    )


def _extract_article(
    html: str, winners: list[str] | None
) -> tuple[str, str | None, bool]:
    outline = PageOutline(html)
    if not (scores := outline.scores()):
        return "", None, False
    winning_path = next((path for path in winners or () if path in scores), None)
    path = winning_path or max(scores, key=scores.get)
    return outline.text(path), path, winning_path is not None


def run_html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "path", "agreed")
