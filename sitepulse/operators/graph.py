"""Random-surfer (PageRank) scores over the page transition graph.

Power iteration with DataFrames: each step joins the current scores with the
normalised edges on the source page and sums by target page. The iterate is
written to the shared folder after every step, which keeps the plan (and the
lineage a lost executor would replay) one step long; only two numbers per
step (the dangling mass and the change) come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.plans.storage import stage


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8, max_iter: int = 300) -> DataFrame:
    """Scores ``(page_title, score)`` for edges ``(src, dst, w)``; scores sum to 1.

    ``s(v) = (1 - d)/N + d * (sum_u s(u) w(u, v) / W(u) + D / N)`` where ``W(u)``
    is the out-weight of ``u`` and ``D`` the total score of pages without
    out-edges. Iterates until no score changes by more than ``tol`` of itself, and
    raises an error if ``max_iter`` steps are not enough.
    """
    # Stored first, as it is read five times and may be costly to compute.
    edges = stage(edges.groupBy("src", "dst").agg(F.sum("w").cast("double").alias("w")), "rank-moves")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    probs = stage(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p")),
                  "rank-edges")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = stage(nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")),
                             "node", "left")
                  .select("node", F.col("_has_out").isNull().alias("dangling")), "rank-nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("page_title"), F.lit(0.0).alias("score"))
    scores = stage(nodes.select("node", "dangling", F.lit(1.0 / n).alias("s")), "rank-iter")
    for _ in range(max_iter):
        dangling_mass = scores.where("dangling").agg(F.sum("s")).first()[0] or 0.0
        flow = (scores.join(probs, scores["node"] == probs["src"])
                .groupBy("dst").agg(F.sum(F.col("s") * F.col("p")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling_mass / n
        nxt = (scores.join(flow, scores["node"] == flow["dst"], "left")
               .select("node", "dangling", F.col("s").alias("_old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("s")))
        nxt = stage(nxt, "rank-iter")
        change = nxt.agg(F.max(F.abs(F.col("s") - F.col("_old")) / F.col("s"))).first()[0]
        scores = nxt.drop("_old")
        if change < tol:
            break
    else:
        raise RuntimeError(f"scores still change by {change:.1e} after {max_iter} steps")
    return scores.select(F.col("node").alias("page_title"), F.col("s").alias("score"))
