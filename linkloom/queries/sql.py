"""Shared DuckDB common table expressions (CTEs) used to build the ``_SQL`` constants."""

MATRIX = """matrix AS (
    SELECT src, dst, arg_max(weight, seq) AS weight FROM graph_edges
    WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight) GROUP BY src, dst)"""

VALID_ENDPOINTS_FILTER = (
    "src IN (SELECT id FROM graph_nodes) AND dst IN (SELECT id FROM graph_nodes)"
)

GRAPH = f"""{MATRIX},
graph AS (SELECT * FROM matrix WHERE {VALID_ENDPOINTS_FILTER}),
links AS (SELECT * FROM graph WHERE weight > 0),
moves AS (SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS prob FROM links),
out_weights AS (
    SELECT id, coalesce(sum(abs(weight)), 0) AS out_weight
    FROM graph_nodes LEFT JOIN graph ON src = id GROUP BY id)"""

NODE_COUNT = "(SELECT count(*) FROM graph_nodes)"

VECTORS = """vectors AS (
    SELECT vector_name, id, arg_max(val, entry_id) AS value FROM vector_entries
    WHERE id IS NOT NULL AND isfinite(val) GROUP BY vector_name, id),
score_a AS (SELECT id, value FROM vectors WHERE vector_name = 'score_a'),
score_b AS (SELECT id, value FROM vectors WHERE vector_name = 'score_b'),
visits AS (SELECT id, value FROM vectors WHERE vector_name = 'visits')"""

READING_TIME = """reading_time AS (
    SELECT 64 * block_id::HUGEINT + slot AS id, vals[slot + 1] AS value
    FROM (SELECT *, unnest(range(64)) AS slot FROM vector_blocks) WHERE isfinite(vals[slot + 1])),
node_reading_time AS (
    SELECT n.id, coalesce(value, 0) AS value
    FROM graph_nodes n LEFT JOIN reading_time t ON t.id = n.id),
reading_share AS (
    SELECT id, coalesce(value / nullif(sum(abs(value)) OVER (), 0), 1 / count(*) OVER ()) AS rank
    FROM node_reading_time)"""

CELLS = """cells AS (
    SELECT block_row, block_col, c.local_row, c.local_col, sum(c.weight) AS weight
    FROM (SELECT block_row, block_col, unnest(cells) AS c FROM matrix_tiles)
    WHERE c.local_row BETWEEN 0 AND 63 AND c.local_col BETWEEN 0 AND 63 AND isfinite(c.weight)
    GROUP BY ALL)"""

LABELS = """labels AS (
    SELECT node_id AS id, arg_max(verdict, review_id) AS label FROM node_reviews
    WHERE verdict IN ('good', 'spam') AND node_id IN (SELECT id FROM graph_nodes)
    GROUP BY node_id)"""

CHANGES = """usable AS (
    SELECT DISTINCT * FROM edge_changes
    WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL
      AND (op = 'delete' OR op = 'set' AND isfinite(weight))),
decided AS (
    SELECT DISTINCT ON (src, dst) * FROM usable ORDER BY changed_at DESC, change_id DESC)"""

CHANGED_GRAPH = f"""{GRAPH}, {CHANGES},
changed_graph AS (
    SELECT * FROM graph ANTI JOIN decided USING (src, dst)
    UNION ALL SELECT src, dst, weight FROM decided WHERE op = 'set' AND {VALID_ENDPOINTS_FILTER})"""

LINK_VERSIONS = f"""{MATRIX}, {CHANGES},
moments AS (
    SELECT src, dst, make_timestamp(epoch_us(changed_at)) AS valid_from,
        if(op = 'set', weight, NULL) AS weight
    FROM usable QUALIFY change_id = max(change_id) OVER (PARTITION BY src, dst, changed_at)
    UNION ALL SELECT src, dst, NULL, weight FROM matrix),
turns AS (
    FROM moments WINDOW pair AS (PARTITION BY src, dst ORDER BY valid_from NULLS FIRST)
    QUALIFY weight IS DISTINCT FROM lag(weight) OVER pair),
link_versions AS (
    SELECT src, dst, (count(weight) OVER pair)::INT AS version, weight, valid_from,
        lead(valid_from) OVER pair AS valid_to
    FROM turns WINDOW pair AS (PARTITION BY src, dst ORDER BY valid_from NULLS FIRST)
    QUALIFY weight IS NOT NULL)"""


def lines(endpoints_filter: str) -> str:
    """Build the ``lines`` and ``text_edges`` CTEs, which parse and deduplicate edge-list text.

    ``endpoints_filter`` is a SQL predicate that checks that both endpoints are known nodes.
    """
    return rf"""fields AS (
    SELECT *, regexp_replace(coalesce(line_text, ''), '^[\x00-\x20]+', '') AS body,
        [regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
         FOR f IN string_split(body, ',')] AS f
    FROM edge_lines),
typed AS (
    SELECT *,
        if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS src,
        if(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS dst,
        if(regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'),
           try_cast(f[3] AS DOUBLE), NULL) AS weight
    FROM fields),
lines AS (
    SELECT *, CASE WHEN body = '' THEN 'blank'
        WHEN starts_with(body, '//') THEN 'comment'
        WHEN len(f) < 3 OR src IS NULL OR dst IS NULL THEN 'malformed'
        WHEN weight IS NULL OR NOT isfinite(weight) THEN 'bad_weight'
        WHEN {endpoints_filter} THEN 'valid' ELSE 'unknown_node' END AS status
    FROM typed),
text_edges AS (
    SELECT src, dst, weight, file_name, line_id, count(*) OVER (PARTITION BY src, dst) AS line_count
    FROM lines WHERE status = 'valid'
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY file_name DESC, line_id DESC) = 1)"""


LINES = lines(VALID_ENDPOINTS_FILTER)


def build_pagerank_ctes(
    name: str,
    edges: str,
    iterations: int,
    nodes: str = "graph_nodes",
    *,
    group: str = "0",
    jump: str = "1 / count(*) OVER (PARTITION BY grp)",
    start: str = "jump",
    damping: str = "0.85e0",
) -> str:
    """Build CTEs that run PageRank power iteration separately for each value of ``group``.

    ``group`` must be a valid expression on both ``edges`` and ``nodes``. ``<name>_steps`` holds
    ``(grp, id, dangling, old_rank, rank)`` for every iteration ``k``, and ``<name>`` holds the
    final iteration.
    """
    return f"""{name}_probs AS MATERIALIZED (
    SELECT grp, src, dst, weight / nullif(sum(abs(weight)) OVER (PARTITION BY grp, src), 0) AS prob
    FROM (SELECT *, {group} AS grp FROM {edges}) QUALIFY prob IS NOT NULL),
{name}_steps(k, grp, id, dangling, damping, jump, old_rank, rank) AS (
    SELECT 0, grp, id, NOT EXISTS (FROM {name}_probs p WHERE p.grp = n.grp AND p.src = n.id),
        {damping}, jump, 0e0, {start}
    FROM (SELECT *, ({jump})::DOUBLE AS jump FROM (SELECT *, {group} AS grp FROM {nodes})) n
    UNION ALL
    SELECT k + 1, r.grp, id, dangling, damping, jump, rank,
        damping * coalesce(inflow, 0) + (damping * mass + 1 - damping) * jump
    FROM (SELECT *, sum(if(dangling, rank, 0)) OVER (PARTITION BY grp) AS mass
          FROM {name}_steps WHERE k < {iterations}) r
    LEFT JOIN (SELECT p.grp, dst, sum(prob * rank) AS inflow
               FROM {name}_probs p JOIN {name}_steps s ON s.grp = p.grp AND s.id = p.src
               GROUP BY p.grp, dst) i ON i.grp = r.grp AND i.dst = r.id),
{name} AS (SELECT * FROM {name}_steps WHERE k = {iterations})"""


def build_convergence_ctes(
    name: str, max_iterations: int, tolerance: float, check_interval: int
) -> str:
    """Build convergence CTEs over the output of ``build_pagerank_ctes``.

    ``trace`` holds per-iteration metrics, and ``stop`` holds the final iteration as ``last_step``.
    """
    return f"""trace AS (
    SELECT k AS iteration, sum(abs(rank - old_rank)) AS residual,
        sum(if(dangling, rank, 0)) AS dangling_mass, sum(rank) AS rank_sum
    FROM {name}_steps WHERE k > 0 GROUP BY k),
stop AS (
    SELECT coalesce(min(iteration), {max_iterations}) AS last_step, count(*) > 0 AS converged
    FROM trace WHERE iteration % {check_interval} = 0 AND residual < {tolerance})"""
