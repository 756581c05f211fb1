"""Union-find over a DataFrame of edges, with the parent pointers also stored as a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.staging import Workspace

LINKS_PER_TASK = 500_000


def union_find(
    edges: DataFrame, workspace: Workspace, roots: DataFrame | None = None
) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to its `root`, the smallest node in its component.

    Root nodes have no row of their own. Pass a previous result as `roots` to add edges to it.

    Each iteration hooks every component onto its smallest neighbour and then compresses the paths.
    The number of components left to merge at least halves every two iterations.
    """
    while True:
        edges, n_edges = workspace.store_counted(_cross_component_links(edges, roots))
        parents = edges.groupBy(F.greatest("a", "b").alias("node")).agg(
            F.min(F.least("a", "b")).alias("root")
        )
        if not n_edges:
            return parents if roots is None else roots
        merged = _compress_paths(
            workspace.store(_coalesce_by_row_count(parents, n_edges)),
            n_edges,
            workspace,
        )
        if roots is not None:
            updated = with_root(roots, merged, "root", "above").selectExpr(
                "node", "above AS root"
            )
            merged = workspace.store(updated.union(merged))
        roots = merged


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str = "root"
) -> DataFrame:
    """Add the root of `node_col` as `root_col`. A node with no row in `roots` is its own root."""
    lookup = roots.select(F.col("node").alias(node_col), F.col("root").alias(root_col))
    return df.join(lookup, node_col, "left").withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


def _cross_component_links(edges: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is not None:
        endpoint_roots = with_root(
            with_root(edges, roots, "a", "root_a"), roots, "b", "root_b"
        )
        edges = endpoint_roots.selectExpr("root_a AS a", "root_b AS b")
    return edges.filter("a != b").select("a", "b")


def _compress_paths(
    parents: DataFrame, n_nodes: int, workspace: Workspace
) -> DataFrame:
    """Repeatedly point each node at its grandparent until all point at a root (pointer jumping)."""
    n_updated = n_nodes
    while n_updated:
        ancestors = _coalesce_by_row_count(
            with_root(parents, parents, "root", "above"), n_nodes
        )
        ancestors, n_updated = workspace.store_counted(
            ancestors, F.col("above") != F.col("root")
        )
        parents = ancestors.selectExpr("node", "above AS root")
    return parents


def _coalesce_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    return df.coalesce(n_rows // LINKS_PER_TASK + 1)
