"""Extract the main text of web pages by removing each host's template boilerplate.

Each page is converted to a token stream: a tag for each block, followed by the block's words. A suffix array over a
host's concatenated streams gives the page frequency (number of distinct pages) of every long substring. Blocks
covered by frequent substrings are classified as template, and the unique runs of blocks between them are kept.

Frequency alone is not enough: ads and reader comments are unique, a host may have only one page, and an article may
be published twice. Semantic markup is therefore also used where available. Blocks marked as boilerplate and
everything outside a marked article are dropped, while the paragraphs of a marked article are always kept.

Pages are parsed and shuffled once, into *shards*. Small hosts share a shard, and large hosts are salted across many.
Each shard's suffix array yields locally frequent candidate substrings, using a threshold low enough that no substring
frequent across the whole host is missed. All shards then count the candidates, and a single threshold is applied to
the per-host totals, so the result is independent of the sharding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.arrays import (
    HASH_BASE,
    iter_chunk_slices,
    find_sorted,
    is_first_in_row,
    make_list_array,
    mix64,
    sizes_to_offsets,
    value_lengths,
    make_struct_array,
)
from tickvol.llm.html_blocks import PROSE_TAGS, Block, Region, parse_page_blocks
from tickvol.llm.suffix_arrays import group_equal_windows
from tickvol.llm.tasks import (
    CHUNK_BYTES,
    ROW_BYTES,
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    sanitize_text,
    estimate_text_bytes,
    with_salt_count,
)
from tickvol.llm.words import Words, hash_strings

# A window becomes a candidate when it reaches this fraction of the shard's prorated threshold. Counts skipped across
# all shards sum to less than this fraction of the host threshold, so a template window's reported count exceeds the
# remaining fraction. This bounds the number of candidates by a multiple of the mean page length.
_LENIENCY = 0.75

_PARSED_SCHEMA = """shard int, page_id bigint, url string, host bigint, first_shard int, n_parts int, n_pages bigint,
    blocks array<struct<tag: string, region: tinyint, only_links: boolean, text: string>>"""
_BLOCK_TYPES = pa.string(), pa.int8(), pa.bool_(), pa.string()
_COUNTS_SCHEMA = "host bigint, first_shard int, n_parts int, least bigint, window bigint, spread bigint"
_TEXTS_SCHEMA = "page_id bigint, url string, text string, n_chars bigint, n_template_chars bigint, n_marked_chars bigint"
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for detecting a host's template.

    Attributes:
        min_tokens: minimum length of a repeated substring, in tokens.
        min_page_share: minimum fraction of the host's pages (at least two pages) that must contain the substring.
        min_cover: minimum fraction of a block's words that such substrings must cover.
        shard_bytes: target HTML size per shard. Each shard builds one suffix array.
    """

    min_tokens: int = 5
    min_page_share: float = 0.05
    min_cover: float = 0.7
    shard_bytes: int = 8 << 20


def extract_main_text(
    pages: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return ``page_id, url, text, n_chars, n_template_chars, n_marked_chars`` for each ``page_id, url, html`` row.

    ``text`` has one retained block per line. The last two columns count the characters removed as repeated template
    and those removed based on markup alone. Null or empty HTML produces empty text. Pages whose URL has no host are
    grouped as one host. Null ids and duplicate rows are processed normally, and exact duplicates of a page are not
    mistaken for template. Pages are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    host = F.xxhash64(
        F.regexp_extract(F.lower(sanitize_text("url")), _HOST_PATTERN, 1)
    ).alias("host")
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        sanitize_text("html").alias("html"),
        host,
    )
    n_shards = math.ceil(estimate_text_bytes(pages, "html") / rules.shard_bytes) or 1
    size = F.octet_length("html") + ROW_BYTES
    n_pages = F.count("*").alias("n_pages")
    sharded_pages = with_salt_count(
        rows, "host", size, rules.shard_bytes, n_pages
    ).selectExpr(
        f"int((pmod(host, {n_shards}) + pmod(xxhash64(page_id, url), n_parts)) % {n_shards}) AS shard",
        *(
            "page_id",
            "url",
            "host",
            f"int(pmod(host, {n_shards})) AS first_shard",
            "int(n_parts)",
            "n_pages",
            "html",
        ),
    )
    shards = map_batches(sharded_pages, _parse_pages, _PARSED_SCHEMA).repartitionById(
        n_shards, "shard"
    )

    def replicate_frequent_windows(
        counts: DataFrame, threshold_fraction: float
    ) -> DataFrame:
        host_cols = ["host", "first_shard", "n_parts", "least"]
        totals = counts.groupBy(*host_cols, "window").agg(
            F.sum("spread").alias("spread")
        )
        frequent = totals.where(F.col("spread") >= threshold_fraction * F.col("least"))
        host_windows = frequent.groupBy(*host_cols).agg(
            F.collect_list(F.struct("window", "spread")).alias("windows")
        )
        host_shards = f"explode(transform(sequence(0, n_parts - 1), part -> (first_shard + part) % {n_shards}))"
        return host_windows.selectExpr(
            f"{host_shards} AS shard", "windows"
        ).repartitionById(n_shards, "shard")

    candidates = replicate_frequent_windows(
        map_groups(
            shards,
            ["shard"],
            partial(_find_candidate_windows, rules=rules),
            _COUNTS_SCHEMA,
        ),
        1 - _LENIENCY,
    )
    template = replicate_frequent_windows(
        map_cogroups(
            shards,
            candidates,
            "shard",
            partial(_count_candidate_windows, rules=rules),
            _COUNTS_SCHEMA,
        ),
        1,
    )
    return map_cogroups(
        shards, template, "shard", partial(_extract_shard, rules=rules), _TEXTS_SCHEMA
    )


def _parse_pages(pages: pa.RecordBatch) -> Iterator[Columns]:
    for chunk in iter_chunk_slices(value_lengths(pages["html"]), CHUNK_BYTES):
        parsed = [parse_page_blocks(page) for page in pages["html"][chunk].to_pylist()]
        fields = {
            name: pa.array([getattr(block, name) for block in chain(*parsed)], dtype)
            for name, dtype in zip(Block._fields, _BLOCK_TYPES)
        }
        yield *pages[chunk].drop_columns("html").columns, make_list_array(
            make_struct_array(**fields), sizes_to_offsets([*map(len, parsed)])
        )


class _TokenStreams:
    """Concatenated token streams of the pages in a shard.

    Attributes:
        page: page index of each token.
        window: hash of the host and the ``min_tokens`` tokens starting at each token, or 0 if they overrun the page.
        n_here, least: for each page, its host's page count in this shard and the host-wide page frequency threshold.
    """

    def __init__(self, shard: pa.RecordBatch, rules: TemplateRules):
        self.shard = shard
        self.blocks = shard["blocks"].flatten()
        tag, _, _, text = self.blocks.flatten()
        tokens = Words.split(pc.binary_join_element_wise("<", tag, "> ", text, ""))
        self.codes = tokens.code
        self.block_starts = tokens.offsets()
        self.first_blocks = sizes_to_offsets(value_lengths(shard["blocks"]))
        self.page_starts = self.block_starts[self.first_blocks]
        self.page = np.repeat(np.arange(len(shard)), np.diff(self.page_starts))

        hosts = shard["host"].to_numpy()
        hashes = np.append(
            hash_strings(tokens.distinct)[tokens.code],
            np.zeros(rules.min_tokens, np.uint64),
        )
        self.window = mix64(hosts)[self.page]
        for shift in range(rules.min_tokens):
            self.window = (
                self.window * HASH_BASE + hashes[shift : shift + len(self.page)]
            )
        self.window[
            self.page_starts[self.page + 1] - np.arange(len(self.page))
            < rules.min_tokens
        ] = 0

        _, self.host_no, pages_per_host = np.unique(
            hosts, return_inverse=True, return_counts=True
        )
        self.n_here = pages_per_host[self.host_no]
        self.n_pages = np.maximum(shard["n_pages"].fill_null(0).to_numpy(), self.n_here)
        self.least = np.maximum(
            2, np.ceil(rules.min_page_share * self.n_pages).astype(np.int64)
        )

    def counts(
        self, positions: np.ndarray, groups: np.ndarray, local_threshold: np.ndarray
    ) -> Columns:
        """Count distinct pages per group of equal windows, keeping the groups that reach ``local_threshold``."""
        first_in_page = is_first_in_row(self.page[positions], mix64(groups) * HASH_BASE)
        _, first_idx, page_freq = np.unique(
            groups[first_in_page], return_index=True, return_counts=True
        )
        is_frequent = (
            page_freq >= local_threshold[self.page[positions[first_in_page][first_idx]]]
        )
        position = positions[first_in_page][first_idx[is_frequent]]
        page = self.page[position]
        host_cols = (
            self.shard.select(["host", "first_shard", "n_parts"]).take(page).columns
        )
        return (
            *host_cols,
            self.least[page],
            self.window[position].view(np.int64),
            page_freq[is_frequent],
        )

    def spread_in(self, host_windows: pa.RecordBatch) -> np.ndarray:
        """Look up the page frequency (``spread``) of the window at each token, defaulting to 0."""
        windows, page_freqs = (
            field.to_numpy() for field in host_windows["windows"].flatten().flatten()
        )
        order = np.argsort(windows)
        found, position = find_sorted(windows[order], self.window.view(np.int64))
        return np.append(page_freqs[order], 0)[np.where(found, position, -1)]


def _find_candidate_windows(shard: pa.RecordBatch, rules: TemplateRules) -> Columns:
    streams = _TokenStreams(shard, rules)
    positions, groups = group_equal_windows(
        streams.codes, streams.page_starts, rules.min_tokens
    )
    threshold_fraction = np.where(
        streams.n_here < streams.n_pages,
        _LENIENCY * streams.n_here / streams.n_pages,
        1,
    )
    local_threshold = threshold_fraction * streams.least
    pages = streams.page[positions]
    is_frequent = np.bincount(groups)[groups] >= local_threshold[pages]
    return streams.counts(
        positions[is_frequent],
        (groups * len(shard) + streams.host_no[pages])[is_frequent],
        local_threshold,
    )


def _count_candidate_windows(
    shard: pa.RecordBatch, nominees: pa.RecordBatch, rules: TemplateRules
) -> Iterator[Columns]:
    streams = _TokenStreams(shard, rules)
    positions = np.flatnonzero(streams.spread_in(nominees))
    yield streams.counts(positions, streams.window[positions], np.ones(len(shard)))


def _extract_shard(
    shard: pa.RecordBatch, template: pa.RecordBatch, rules: TemplateRules
) -> Iterator[Columns]:
    streams = _TokenStreams(shard, rules)
    repeated = _flag_repeated_blocks(
        streams, streams.spread_in(template), rules
    ).tolist()
    blocks = list(
        map(
            Block._make,
            zip(*(field.to_pandas().tolist() for field in streams.blocks.flatten())),
        )
    )
    texts = (
        _build_main_text(blocks[start:stop], repeated[start:stop])
        for start, stop in pairwise(streams.first_blocks)
    )
    yield shard["page_id"], shard["url"], *zip(*texts)


def _build_main_text(
    blocks: Sequence[Block], repeated: Sequence[bool]
) -> tuple[str, int, int, int]:
    best_region = max([Region.UNMARKED, *(block.region for block in blocks)])
    lines, n_template, n_marked = [], 0, 0
    for block, is_repeated in zip(blocks, repeated):
        in_article = block.region == best_region > Region.UNMARKED
        if is_repeated and not (in_article and block.tag in PROSE_TAGS):
            n_template += len(block.text)
        elif block.region < best_region or block.only_links and not in_article:
            n_marked += len(block.text)
        else:
            lines.append(block.text)
    text = "\n".join(lines)
    return text, len(text), n_template, n_marked


def _flag_repeated_blocks(
    streams: _TokenStreams, window_page_freq: np.ndarray, rules: TemplateRules
) -> np.ndarray:
    """Return a mask, in block order, of the blocks covered by substrings that are frequent across pages."""
    # A token's page frequency is the maximum over all windows that cover it.
    page_freq = window_page_freq.copy()
    block_starts = streams.block_starts
    for lag in range(1, rules.min_tokens):
        np.maximum(page_freq[lag:], window_page_freq[:-lag], out=page_freq[lag:])

    copies = np.array(
        [
            *map(
                _estimate_page_copies,
                np.split(page_freq, streams.page_starts[1:-1]),
                streams.n_pages,
            )
        ]
    )
    covered_cumsum = sizes_to_offsets(page_freq > copies[streams.page])
    covered_words = (
        covered_cumsum[block_starts[1:]] - covered_cumsum[block_starts[:-1] + 1]
    )
    return covered_words >= rules.min_cover * (np.diff(block_starts) - 1)


def _estimate_page_copies(spread: np.ndarray, n_pages: int) -> int:
    """Estimate a page's copy count as the page frequency reached by 90% of its tokens.

    Text only counts as template if it occurs on more pages than the article itself.
    """
    if not len(spread):
        return 1
    p10_idx = len(spread) // 10
    return max(spread.min(), min(np.partition(spread, p10_idx)[p10_idx], n_pages - 1))
