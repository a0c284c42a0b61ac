"""A trie of conversation prefixes, used to measure how much a prefix cache or tree-structured training would save.

The trie is built bottom-up. At each depth, the conversations that end there are merged with the nodes carried up from
below, the last turn is dropped, and the remaining prefixes are regrouped. Each node is discovered and its subtree
aggregated in the same step.

With one shuffle per depth, the longest conversation would determine the runtime. Instead, the paths are sorted once, so
paths with a common prefix are adjacent, and each task processes runs of bounded size through a whole *stride* of depths
(see `peeling`). A prefix shared by a third of all conversations simply spans many runs, so it causes no skew. Turns are
shuffled as 128-bit digests.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from reelkin.llm.batches import map_batches, map_groups
from reelkin.llm.ordered_digests import sha256_concat_by_key
from reelkin.llm.peeling import (
    DIGEST_BYTES,
    NODE_SCHEMA,
    AGGREGATE_COLUMNS,
    peel_borders,
    peel_paths,
)
from reelkin.llm.turns import normalize_turns, turn_digest, find_empty_conversations
from reelkin.operators.frames import union_all
from reelkin.operators.joins import lookup
from reelkin.operators.ranking import rank_within_groups
from reelkin.sources.scratch import materialize

STRIDE = 2**14
TURNS_PER_RUN = 2**17

_ID_BITS_PER_PART = 12


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    n_tokens: str = "octet_length(text)",
    stride: int = STRIDE,
    turns_per_run: int = TURNS_PER_RUN,
) -> DataFrame:
    """Return one row for each distinct conversation prefix in `turns` (`conv_id`, `turn`, `role`, `text`).

    A node's members are the conversations that start with its prefix. Each row has the smallest member `conv_id`,
    `depth` (0 for the root), `parent_conv_id` (null for the root), `n_convs` and `n_children`. Over the node's subtree,
    itself included, `n_leaves` counts the leaves and `saved_tokens` sums (`n_convs` - 1) times the last turn's size.
    `ends_sha256` is the digest of the ascending, comma-joined ids of the members that end at the node.

    The SQL expression `n_tokens` computes a turn's size from its `role` and `text`. Conversations in `conv_ids` that
    have no turns end at the root. `stride` and `turns_per_run` bound the row and task sizes and never affect the result.

    Turns are ordered by turn number, nulls first, then by role and text; a duplicate row counts as another turn. A null
    role or text is treated as empty, and texts are never truncated. Rows with a null `conv_id` are ignored. Extra
    columns are dropped. If there are no conversations, the result has no rows, not even a root.
    """
    if min(stride, turns_per_run) < 1:
        raise ValueError("a stride and a run must hold at least one turn")
    segments = materialize(_build_segments(normalize_turns(turns), n_tokens, stride))
    max_stage = segments.selectExpr("coalesce(max(stage), 0)").first()[0]
    if conv_ids is not None:
        empty_segment_exprs = [
            "0L AS stage",
            "0L AS last_stage",
            "X'' AS path",
            "CAST(array() AS array<bigint>) AS sizes",
        ]
        segments = segments.unionByName(
            materialize(find_empty_conversations(conv_ids, segments)).selectExpr(
                "conv_id", *empty_segment_exprs
            )
        )

    stage_results, carried_nodes = [], None
    for stage in range(max_stage, -1, -1):
        paths = _add_prefix_digest(segments, stage)
        entries = _aggregate_leaf_entries(paths.filter("stage = last_stage"))
        if carried_nodes is not None:
            # All members of a carried node share its prefix, so joining on the smallest conv_id recovers its path.
            entries = entries.unionByName(
                carried_nodes.join(paths, "conv_id").select(*entries.columns)
            )
        nodes = _build_stage_nodes(entries, turns_per_run)
        carried_nodes = nodes.filter("depth = 0").select(*AGGREGATE_COLUMNS)
        parents = nodes.filter("n_children > 0").selectExpr(
            "key AS parent_key", "conv_id AS parent_conv_id"
        )
        with_parents = lookup(
            nodes.filter("depth > 0") if stage else nodes, parents, "parent_key", "left"
        )
        stage_results.append(
            with_parents.withColumn("depth", col("depth") + stage * stride)
        )
    return union_all(stage_results).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        *AGGREGATE_COLUMNS[1:-1],
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def _build_segments(turns: DataFrame, n_tokens: str, stride: int) -> DataFrame:
    """Return one row per conversation and `stage` of `stride` depths, with its turn digests (`path`) and `sizes`.

    A conversation that exactly fills a stage ends at the start of the next one, with an empty path.
    """
    keyed_turns = turns.withColumn("slot", expr("xxhash64(conv_id, turn)"))
    duplicate_keys = materialize(
        keyed_turns.groupBy("slot").count().filter("count > 1")
    )
    # Only turns with a duplicate turn number carry their text into the sort, as a tie-breaker.
    hashed_turns = lookup(keyed_turns, duplicate_keys, "slot", "left").select(
        "conv_id",
        "turn",
        expr("IF(count > 1, struct(role, text), NULL) AS tie_break"),
        turn_digest(DIGEST_BYTES),
        expr(f"coalesce(bigint({n_tokens}), 0) AS size"),
    )
    ranked_turns = rank_within_groups(
        materialize(hashed_turns), ["conv_id"], ["turn", "tie_break"]
    )
    stage_columns = expr(f"(rank - 1) DIV {stride} AS stage"), expr(
        f"group_size DIV {stride} AS last_stage"
    )
    sorted_turns = expr("sort_array(collect_list(struct(rank, digest, size))) AS turns")
    return (
        ranked_turns.groupBy("conv_id", *stage_columns)
        .agg(sorted_turns, expr("any(rank = group_size) AS has_last_turn"))
        .selectExpr(
            "*",
            "explode(sequence(stage, IF(has_last_turn, last_stage, stage))) AS reached",
        )
        .selectExpr(
            "conv_id",
            "reached AS stage",
            "last_stage",
            "IF(reached = stage, turns, array()) AS turns",
        )
        .selectExpr(
            "* EXCEPT (turns)",
            "unhex(array_join(turns.digest, '')) AS path",
            "turns.size AS sizes",
        )
    )


def _add_prefix_digest(segments: DataFrame, stage: int) -> DataFrame:
    """Return the segments of `stage` with an `anchor` column, the digest of all preceding turns."""
    stage_segments = segments.filter(f"stage = {stage}")
    if not stage:
        return stage_segments.withColumn("anchor", lit(b""))
    earlier_segments = segments.filter(
        f"stage < {stage} AND last_stage >= {stage}"
    ).groupBy("conv_id")
    digests_expr = (
        "sort_array(collect_list(struct(stage, sha2(path, 256) AS digest))).digest"
    )
    return stage_segments.join(
        earlier_segments.agg(
            expr(f"unhex(sha2(array_join({digests_expr}, ''), 256)) AS anchor")
        ),
        "conv_id",
    )


def _aggregate_leaf_entries(paths: DataFrame) -> DataFrame:
    """Return one entry per distinct conversation, aggregated over its duplicates."""
    keyed_paths = paths.withColumn(
        "key", expr("unhex(sha2(concat(anchor, path), 256))")
    )
    id_parts = keyed_paths.groupBy(
        "key", shiftright("conv_id", _ID_BITS_PER_PART).alias("part")
    ).agg(
        expr(
            "array_join(sort_array(collect_list(conv_id))::array<string>, ',') AS text"
        )
    )
    distinct_paths = keyed_paths.groupBy("key", "anchor", "path", "sizes").agg(
        expr("min(conv_id) AS conv_id"), expr("count(*) AS n_convs")
    )
    zero_aggregates = [
        f"0L AS {name}" for name in ("n_children", "n_leaves", "saved_tokens")
    ]
    return distinct_paths.join(
        sha256_concat_by_key(id_parts, "key", ","), "key"
    ).selectExpr("* EXCEPT (key, sha256)", *zero_aggregates, "sha256 AS ends_sha256")


def _build_stage_nodes(entries: DataFrame, turns_per_run: int) -> DataFrame:
    """Build the finalized trie nodes of one stage. Nodes at depth 0 correspond to its `anchor` prefixes."""
    sorted_entries = (
        materialize(entries)
        .orderBy("anchor", "path")
        .withColumn("place", monotonically_increasing_id())
    )
    passes = [
        materialize(
            map_batches(
                sorted_entries,
                partial(peel_paths, turns_per_run=turns_per_run),
                NODE_SCHEMA,
            )
        )
    ]
    while True:
        border_nodes = passes[-1].filter("border > 0")
        run_sizes = border_nodes.groupBy("run").count()
        n_runs, max_run_size = run_sizes.selectExpr(
            "count(*)", "coalesce(max(count), 1)"
        ).first()
        fan_in = max(2, turns_per_run // max_run_size)
        if n_runs <= fan_in:
            break
        merge_groups = rank_within_groups(run_sizes, [], ["run"]).selectExpr(
            "run", f"(rank - 1) DIV {fan_in} AS merged"
        )
        merged_nodes = map_groups(
            border_nodes.join(merge_groups, "run"),
            "merged",
            partial(peel_borders, is_everything=False),
            NODE_SCHEMA,
        )
        passes.append(materialize(merged_nodes))
    final_pass = map_groups(
        border_nodes.withColumn("merged", lit(0)),
        "merged",
        partial(peel_borders, is_everything=True),
        NODE_SCHEMA,
    )
    return union_all([*passes, materialize(final_pass)]).filter("border = 0")
