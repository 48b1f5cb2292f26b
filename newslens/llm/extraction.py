"""Extract the main text of web pages using wrappers inferred from all pages of each host.

Pages with the same shape are pre-aggregated within their input partition. Shapes are then aligned within many small
groups per host, and then across groups, so each task processes only a fraction of a large host. Every stage orders its
input deterministically, which makes the wrappers independent of partitioning. Every stage also records its slot
mapping, so that a later aggregation can count the distinct texts and pages per wrapper slot.

A host whose shapes do not fit in one wrapper is split across several. Its shapes are aligned by layout, so that pages
with the same containers share statistics.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import count, groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newslens.functions.columns import ColumnOrName, as_column
from newslens.llm.addresses import extract_host
from newslens.llm.article import find_article_blocks
from newslens.llm.batches import batch_udf, iter_slices
from newslens.llm.html_tokens import PROSE_TAGS, TEXT, read_page, extract_tag
from newslens.llm.wrappers import (
    GROUP,
    Pattern,
    generalise,
    generalise_all,
    infer_page_pattern,
)
from newslens.operators.skew import salted_join
from newslens.sources.workspace import materialize

GROUPS_PER_HOST = 64
# A shape that would grow a wrapper beyond this many nodes starts an overflow wrapper for its host.
MAX_WRAPPER_SIZE = 4000
# Patterns of any size are merged if the result is at most this multiple of the smaller pattern's size.
MAX_GROWTH_RATIO = 1.5
_PATTERNS_SCHEMA = "host string, shape bigint, layout bigint, wrapper string"
# ``seen`` holds the text checksums and page checksums for each slot.
_SHAPE_STATS_SCHEMA = f"{_PATTERNS_SCHEMA}, seen array<array<array<bigint>>>"
# Each row holds either a wrapper, or a member shape with the mapping from its slots to the wrapper's slots.
_ALIGNED_SCHEMA = f"{_PATTERNS_SCHEMA}, member bigint, slots array<int>"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer each host's wrappers from the ``url`` and ``html`` columns.

    Returns ``host``, ``part``, ``shapes`` and ``wrapper`` (a ``wrappers.Pattern`` as JSON). Every host has a default
    wrapper, part 0. Each overflow part lists the page ``shapes`` that use it instead of the default.
    """
    shape_stats = _materialize_partitions(
        pages.select(extract_host("url").alias("host"), "html").dropna(),
        _aggregate_by_shape,
        _SHAPE_STATS_SCHEMA,
    )
    shape_bucket, layout_bucket = (
        pmod(key, lit(GROUPS_PER_HOST)) for key in ("shape", "layout")
    )
    wrappers, slot_mappings = _merge_wrappers(shape_stats, [shape_bucket, lit(0)])
    overflow_hosts = wrappers.where(col("part") != 0).select("host").distinct()
    if not overflow_hosts.isEmpty():
        group_keys = [
            xxhash64("layout", shape_bucket),
            col("layout"),
            layout_bucket,
            lit(0),
        ]
        realigned = _merge_wrappers(
            salted_join(shape_stats, overflow_hosts, ["host"], "left_semi"), group_keys
        )
        wrappers, slot_mappings = (
            salted_join(original, overflow_hosts, ["host"], "left_anti").unionByName(
                replacement
            )
            for original, replacement in zip((wrappers, slot_mappings), realigned)
        )
    overflow_groups = slot_mappings.where(col("part") != 0).groupBy("host", "part")
    shapes = overflow_groups.agg(sort_array(collect_list("shape")).alias("shapes"))
    with_totals = wrappers.join(
        _slot_totals(shape_stats, slot_mappings), ["host", "part"], "left"
    ).join(shapes, ["host", "part"], "left")
    wrapper = batch_udf(_summarise, "string")(struct("wrapper", "totals"))
    return with_totals.select("host", "part", "shapes", wrapper.alias("wrapper"))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text``, with one block per line and collapsed whitespace.

    ``wrappers`` are inferred from ``pages`` if not provided. A page whose URL has no host, or whose host has no
    wrapper, is processed on its own. Null HTML and boilerplate-only pages produce an empty string. Duplicate rows are
    preserved, and duplicate pages never cause an article to be classified as template text.
    """
    wrappers = materialize(infer_wrappers(pages)) if wrappers is None else wrappers
    keyed_pages = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    join_keys = ["host"]
    if (
        "shapes" in wrappers.columns
        and not (overflow_wrappers := wrappers.dropna(subset="shapes")).isEmpty()
    ):
        keyed_pages = _assign_wrapper_parts(keyed_pages, overflow_wrappers)
        join_keys = ["host", "part"]
    joined = salted_join(
        keyed_pages, wrappers.select(*join_keys, "wrapper"), join_keys, "left"
    )
    return joined.select("page_id", "url", main_text("html", "wrapper").alias("text"))


def main_text(html: ColumnOrName, wrapper: ColumnOrName | None = None) -> Column:
    """Extract a page's article text. The wrapper is first generalised to the page so new elements are not missed."""
    wrapper_col = lit(None).cast("string") if wrapper is None else as_column(wrapper)
    return batch_udf(_extract_text_batch, "string")(
        struct(as_column(html).alias("html"), wrapper_col.alias("wrapper"))
    )


def _extract_text_batch(rows: pa.StructArray) -> pa.Array:
    encoded = rows.field("wrapper").dictionary_encode()
    texts = []
    wrappers = [
        Pattern.from_json(wrapper_json)
        for wrapper_json in encoded.dictionary.to_pylist()
    ]
    for html, index in zip(rows.field("html").to_pylist(), encoded.indices.to_pylist()):
        page = read_page(html or "")
        matched = (
            infer_page_pattern(page)
            if index is None
            else generalise(wrappers[index], infer_page_pattern(page))
        )
        texts.append(
            "\n".join([page.blocks[block] for block in find_article_blocks(matched)])
        )
    return pa.array(texts, pa.string())


def _assign_wrapper_parts(pages: DataFrame, overflow_wrappers: DataFrame) -> DataFrame:
    """Add each page's wrapper ``part``. Only pages from hosts in ``overflow_wrappers`` are parsed."""
    hosts = overflow_wrappers.select("host").distinct()
    overflow_host_pages, other_pages = (
        salted_join(pages, hosts, ["host"], how) for how in ("left_semi", "left_anti")
    )
    with_shape = materialize(
        overflow_host_pages.withColumn(
            "shape", batch_udf(_hash_page_shapes, "bigint")("html")
        ),
        spread=True,
    )
    shape_to_part = overflow_wrappers.select(
        "host", explode("shapes").alias("shape"), "part"
    )
    with_part = salted_join(with_shape, shape_to_part, ["host", "shape"], "left").drop(
        "shape"
    )
    return with_part.unionByName(other_pages, allowMissingColumns=True).fillna(
        {"part": 0}
    )


def _hash_page_shapes(pages: pa.Array) -> pa.Array:
    return pa.array(
        [
            _hash(infer_page_pattern(read_page(html or "")).expression())
            for html in pages.to_pylist()
        ],
        pa.int64(),
    )


def _get_container_labels(pattern: Pattern) -> set[str]:
    """Return the container labels that define a page's layout, ignoring prose elements."""
    labels = set().union(*map(_get_container_labels, pattern.parts))
    return (
        labels
        if pattern.label in (TEXT, GROUP) or extract_tag(pattern.label) in PROSE_TAGS
        else labels | {pattern.label}
    )


def _materialize_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition and materialize the result. Missing fields are set to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = func(batches)
        while chunk := list(islice(records, 256)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return materialize(rows.mapInArrow(process_partition, schema))


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1


def _aggregate_by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for pages in iter_slices(batch):
            patterns_by_shape: dict[tuple[str, int], list[Pattern]] = {}
            for host, html in zip(*pages.to_pydict().values()):
                pattern = infer_page_pattern(read_page(html))
                patterns_by_shape.setdefault(
                    (host, _hash(pattern.expression())), []
                ).append(pattern)
            for (host, shape), patterns in patterns_by_shape.items():
                pattern = generalise_all(patterns)
                slot_checksums = [
                    [slot.usage.texts, slot.usage.pages] for slot in pattern.slots()
                ]
                wrapper = pattern.summary(
                    [len(texts), len(pages)] for texts, pages in slot_checksums
                ).to_json()
                layout = _hash(" ".join(sorted(_get_container_labels(pattern))))
                yield {
                    "host": host,
                    "shape": shape,
                    "layout": layout,
                    "wrapper": wrapper,
                    "seen": slot_checksums,
                }


def _merge_wrappers(
    shape_stats: DataFrame, group_keys: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Align by each group key in turn. Return the ``wrapper`` per ``part``, and each shape's part and ``slots``."""
    patterns, slot_mappings = shape_stats, None
    for group_key in group_keys:
        aligned = _align_patterns(patterns, group_key)
        patterns = aligned.dropna(subset="wrapper")
        new_mappings = aligned.dropna(subset="member").select(
            "host", "member", "shape", "slots"
        )
        if slot_mappings is not None:
            joined = salted_join(
                slot_mappings,
                new_mappings.toDF("host", "part", "target", "targets"),
                ["host", "part"],
            )
            new_mappings = joined.select(
                "host",
                "shape",
                "target",
                transform("slots", lambda slot: get("targets", slot)),
            )
        slot_mappings = new_mappings.toDF("host", "shape", "part", "slots")
    return patterns.select("host", col("shape").alias("part"), "wrapper"), slot_mappings


def _slot_totals(shape_stats: DataFrame, slot_mappings: DataFrame) -> DataFrame:
    """Count the distinct texts and pages per slot for each ``host`` and ``part``, flattened in slot order."""
    joined = salted_join(
        shape_stats.select("host", "shape", "seen"), slot_mappings, ["host", "shape"]
    )
    slots = joined.select(
        "host", "part", inline(arrays_zip("slots", "seen")).alias("slot", "seen")
    )
    checksum_lists = slots.select(
        "host", "part", "slot", posexplode("seen").alias("kind", "checksums")
    )
    checksums = checksum_lists.withColumn("checksum", explode("checksums"))
    counts = checksums.groupBy("host", "part", "slot", "kind").agg(
        count_distinct("checksum").alias("total")
    )
    sorted_counts = sort_array(collect_list(struct("slot", "kind", "total")))
    return counts.groupBy("host", "part").agg(sorted_counts["total"].alias("totals"))


def _summarise(rows: pa.StructArray) -> pa.Array:
    wrappers = []
    for row in rows.to_pylist():
        totals = row["totals"] or []
        wrappers.append(
            Pattern.from_json(row["wrapper"])
            .summary(zip(totals[::2], totals[1::2]))
            .to_json()
        )
    return pa.array(wrappers, pa.string())


def _align_patterns(patterns: DataFrame, group_key: Column) -> DataFrame:
    """Align patterns per host and group into wrapper and member rows. The first wrapper's ``shape`` is the group key."""
    grouped = patterns.select(
        "host", group_key.alias("group"), "shape", "layout", "wrapper"
    ).repartition("host", "group")
    return _materialize_partitions(
        grouped.sortWithinPartitions("host", "group", "shape"),
        _align_groups,
        _ALIGNED_SCHEMA,
    )


def _align_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (host, group), shapes in groupby(rows, itemgetter(0, 1)):
        for wrapper_index, (wrapper, layout, members) in enumerate(
            _align_shapes(shapes)
        ):
            key = {
                "host": host,
                "shape": _hash(f"{group} {wrapper_index}") if wrapper_index else group,
            }
            yield key | {"layout": layout, "wrapper": wrapper.to_json()}
            slot_indices = {
                slot_id: index
                for index, slot in enumerate(wrapper.slots())
                for slot_id in slot.blocks
            }
            for member, slot_ids in members.items():
                yield key | {
                    "member": member,
                    "slots": [slot_indices[slot_id] for slot_id in slot_ids],
                }


def _align_shapes(
    rows: Iterator[tuple],
) -> Iterator[tuple[Pattern, int, dict[int, list[int]]]]:
    """Yield each wrapper, its first layout, and each member shape's slot ids, which are tracked in ``blocks``."""
    wrapper = None
    first_layout = None
    members = {}
    id_counter = count()
    for (member, layout), shape_rows in groupby(rows, itemgetter(2, 3)):
        shape = reduce(generalise, (Pattern.from_json(row[4]) for row in shape_rows))
        slots_by_id = {next(id_counter): slot for slot in shape.slots()}
        shape = shape.with_slots(
            slot._replace(blocks=(slot_id,)) for slot_id, slot in slots_by_id.items()
        )
        if wrapper and (merged := _try_extend_wrapper(wrapper, shape)):
            wrapper = merged
        else:
            if wrapper:
                yield wrapper, first_layout, members
            wrapper, first_layout, members = shape, layout, {}
        members[member] = list(slots_by_id)
    yield wrapper, first_layout, members


def _try_extend_wrapper(wrapper: Pattern, shape: Pattern) -> Pattern | None:
    """Return ``wrapper`` merged with ``shape``, or None if the result exceeds both the size and growth limits."""
    merged = generalise(wrapper, shape)
    size = merged.size()
    return (
        merged
        if size <= MAX_WRAPPER_SIZE
        or size <= MAX_GROWTH_RATIO * min(wrapper.size(), shape.size())
        else None
    )
