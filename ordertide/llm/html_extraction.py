"""Extract the main text of web pages using per-host wrapper induction.

1. Parse each page once into a layout tree and the text blocks in its nodes.
2. Align each distinct layout with its host's most common layout. Matched nodes share a slot;
   unmatched nodes get their own slots under their parent's slot.
3. Aggregate slot statistics across all pages of the host. Slots whose text is constant or has low
   cardinality belong to the template. Slots whose text varies hold content.

Menus, adverts and reader comments also vary, so a varying slot is excluded if it is mostly links,
is marked up as boilerplate, or lies outside the container where the host's pages have most of their
content. These heuristics are the only signals available for a host with a single page. Hosts are
processed only through aggregations, so a host's pages are never collected into a single task.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    length,
    octet_length,
    posexplode,
    struct,
    transform,
    udf,
    when,
    xxhash64,
)

from ordertide.llm.batches import split_text_batches
from ordertide.llm.columns import text_or_empty
from ordertide.llm.dom import (
    ARTICLE,
    FURNITURE,
    MAIN,
    PLAIN,
    Page,
    find_peripheral_nodes,
    match_trees,
    parse_page,
    get_node_tag,
)
from ordertide.llm.joins import NARROW_ROW_BYTES, lookup_join
from ordertide.llm.url_filter import url_host
from ordertide.sources.workspace import Materializer, materialize, scratch_tables

TEMPLATE = "template"
MENU = "menu"
CONTENT = "content"

# A slot is classified as template if its values occur at least this many times on average.
_ROTATION = 4
_MENU_LINK_SHARE = 0.7
_PLAIN_PROSE_TAGS = frozenset("p h2 h3 h4 blockquote pre td th".split())


def _select_article_roles(page: Page) -> set[str]:
    """Return the roles of the narrowest declared region that holds at least 20% of the prose."""
    prose_chars: Counter[str] = Counter()
    for node, text, link_chars in page.blocks:
        prose_chars[page.layout[node][2]] += max(len(text) - link_chars, 0)
    total = prose_chars.total() - prose_chars[FURNITURE]
    regions = ({ARTICLE}, {ARTICLE, MAIN}, {ARTICLE, MAIN, PLAIN})
    return next(
        roles
        for roles in regions
        if 5 * sum(map(prose_chars.__getitem__, roles)) >= total
    )


def _summarise_page(html: str) -> dict:
    """Return a page's layout, its candidate content blocks, and statistics for their nodes."""
    page = parse_page(html)
    roles = _select_article_roles(page)
    node_stats: dict[int, dict] = {}
    for node, text, link_chars in page.blocks:
        stats = node_stats.setdefault(
            node, {"node": node, "value": 0, "chars": 0, "link_chars": 0}
        )
        stats["value"] = xxhash.xxh3_64_intdigest(text, stats["value"]) >> 1
        stats["chars"] += len(text)
        stats["link_chars"] += link_chars
    blocks = [
        {"node": n, "text": text}
        for n, text, _ in page.blocks
        if page.layout[n][2] in roles
    ]
    candidate_nodes = [node for node in node_stats if page.layout[node][2] in roles]
    # Always keep these nodes, even if pages share them: headlines repeat and articles get copied.
    article_nodes = [
        node for node in candidate_nodes if page.layout[node][2] == ARTICLE
    ]
    longest = sorted(article_nodes, key=lambda node: node_stats[node]["chars"])[-1:]
    headlines = [
        node for node in article_nodes if get_node_tag(page.layout[node]) == "h1"
    ]
    plain_prose = [
        node for node in article_nodes if page.layout[node][1] in _PLAIN_PROSE_TAGS
    ]
    return {
        "layout": json.dumps(page.layout, separators=(",", ":")),
        "edition": sum(node_stats[node]["value"] for node in candidate_nodes) % 2**63,
        "filled": [node_stats[node] for node in candidate_nodes],
        "certain": longest + headlines + plain_prose,
        "blocks": blocks,
    }


def _parse_pages(pages: DataFrame) -> DataFrame:
    int_type = pa.int64()
    stats_type = pa.struct(
        [(name, int_type) for name in ("node", "value", "chars", "link_chars")]
    )
    fields = {
        "layout": pa.string(),
        "edition": int_type,
        "filled": pa.list_(stats_type),
        "certain": pa.list_(int_type),
        "blocks": pa.list_(pa.struct([("node", int_type), ("text", pa.string())])),
    }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, "html"):
            summaries = pa.array(
                map(_summarise_page, batch["html"].to_pylist()), pa.struct(fields)
            )
            yield pa.record_batch(
                [batch["page"], *summaries.flatten()], ["page", *fields]
            )

    raw_df = pages.select(
        struct("page_id", "url").alias("page"), text_or_empty("html").alias("html")
    )
    schema = (
        f"{raw_df.select('page').schema.toDDL()}, layout string, edition bigint, "
        "filled array<struct<node: bigint, value: bigint, chars: bigint, link_chars: bigint>>, "
        "certain array<bigint>, blocks array<struct<node: bigint, text: string>>"
    )
    parsed_df = raw_df.mapInArrow(parse_batches, schema).withColumn(
        "host", url_host("page.url")
    )
    return parsed_df.withColumn("layout_id", xxhash64("host", "layout"))


def _slot_paths(layout: str, reference: str) -> list[str]:
    """Map each node to its matching reference node, or to a path under its matched ancestor."""
    nodes = json.loads(layout)
    matches = match_trees(nodes, json.loads(reference))
    paths: list[str] = []
    unmatched_counts: Counter[tuple] = Counter()
    for node, (parent, label, role) in enumerate(nodes):
        unmatched_counts[parent, label] += node not in matches
        segment = (
            f"{xxhash.xxh32_hexdigest(label + role)}[{unmatched_counts[parent, label]}]"
        )
        paths.append(
            str(matches[node]) if node in matches else f"{paths[parent]}/{segment}"
        )
    return paths


def _align_layouts(parsed_df: DataFrame, persist: Materializer) -> DataFrame:
    """Return each host's distinct layouts, with a `slots` array holding one slot id per node."""
    layouts = persist(parsed_df.groupBy("host", "layout", "layout_id").count())
    most_common_layout = F.max(struct("count", length("layout"), "layout"))["layout"]
    references = persist(
        layouts.groupBy("host").agg(most_common_layout.alias("reference"))
    )
    row_bytes = NARROW_ROW_BYTES + octet_length("host") + octet_length("reference")
    paths = udf(_slot_paths, "array<string>", useArrow=True)("layout", "reference")
    joined_df = lookup_join(layouts, references, ["host"], row_bytes=row_bytes)
    slots = transform("paths", lambda path: xxhash64("host", path))
    return joined_df.withColumn("paths", paths).select(
        "layout_id", "layout", slots.alias("slots")
    )


def _classify_slots(parsed_df: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return each slot's `kind` and mean `size`. Duplicate pages count as one `edition`."""
    pages = parsed_df.select("layout_id", "edition", "filled")
    row_bytes = NARROW_ROW_BYTES + 8 * F.size("slots")
    occurrences = lookup_join(
        pages, layouts.drop("layout"), ["layout_id"], row_bytes=row_bytes
    ).select(
        "edition",
        inline(
            transform("filled", lambda n: n.withField("slot", col("slots")[n["node"]]))
        ),
    )
    slot_stats = occurrences.groupBy("slot").agg(
        count_distinct("edition").alias("editions"),
        count_distinct("value").alias("values"),
        (F.sum("link_chars") / F.sum("chars")).alias("link_share"),
        avg("chars").alias("size"),
    )
    n_editions = col("editions")
    n_values = col("values")
    is_template = ((n_values == 1) & (n_editions > 1)) | (
        n_editions >= _ROTATION * n_values
    )
    kind = when(is_template, TEMPLATE).when(col("link_share") >= _MENU_LINK_SHARE, MENU)
    return slot_stats.select("slot", "size", kind.otherwise(CONTENT).alias("kind"))


def _find_nodes_to_drop(layout: str, slots: list[Row]) -> list[int]:
    content_sizes = {node: size for node, kind, size in slots if kind == CONTENT}
    non_content_nodes = {node for node, kind, _ in slots if kind != CONTENT}
    return sorted(
        non_content_nodes | find_peripheral_nodes(json.loads(layout), content_sizes)
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the extracted `text` for each row of `pages`.

    Content blocks are joined in document order with single spaces. The text is empty if the HTML
    is null or has no content. Pages without a host in their URL are treated as one host, and
    duplicate rows do not affect the results for other rows.
    """
    parsed_df = materialize(_parse_pages(pages))
    with scratch_tables() as persist:
        layouts = persist(_align_layouts(parsed_df, persist))
        slot_kinds = persist(_classify_slots(parsed_df, layouts))
        nodes = layouts.select("layout_id", posexplode("slots").alias("node", "slot"))
        kinds_agg = collect_list(struct("node", "kind", "size")).alias("kinds")
        layout_kinds = (
            lookup_join(nodes, slot_kinds, ["slot"]).groupBy("layout_id").agg(kinds_agg)
        )
        nodes_to_drop_udf = udf(_find_nodes_to_drop, "array<int>", useArrow=False)
        dropped_col = nodes_to_drop_udf("layout", "kinds").alias("dropped")
        nodes_to_drop = materialize(
            layout_kinds.join(layouts, "layout_id").select("layout_id", dropped_col)
        )

    page_blocks = parsed_df.select("page", "layout_id", "certain", "blocks")
    row_bytes = NARROW_ROW_BYTES + 4 * F.size("dropped")
    joined_df = lookup_join(
        page_blocks, nodes_to_drop, ["layout_id"], "left", row_bytes
    )
    flagged_df = joined_df.withColumn(
        "gone", array_except(coalesce("dropped", array()), "certain")
    )
    content_blocks = F.filter(
        "blocks", lambda block: ~array_contains("gone", block["node"])
    )
    return flagged_df.select(
        "page.*", array_join(content_blocks["text"], " ").alias("text")
    )
