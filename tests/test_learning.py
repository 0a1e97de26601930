"""Test models on held-out data and with insufficient training data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from linkloom.models.linear import LinearModel
from linkloom.models.links import suggest_links
from linkloom.models.spam import classify_spam
from linkloom.models.traffic import predict_visits
from linkloom.operators.communities import find_communities
from linkloom.operators.spectral import embed_nodes
from linkloom.queries import learning, sql
from linkloom.queries.crawl import Crawl
from linkloom.sources.published import PublishedTable
from tests.brute_force import SmallGraph, roc_auc
from tests.support import collect_by_key, collect_by_pair, edge_table, run_sql


def notes(spark, path) -> dict:
    return PublishedTable(spark, path).manifest().notes


def test_spam_classifier_on_held_out_labels(spark, data_dir, tmp_path):
    scores = learning.spam_classifier(spark, f"{data_dir}/sf0.01", tmp_path).toPandas()
    held_out = (
        scores[scores.split == "test"].groupby("label").spam_score.apply(np.array)
    )
    auc = roc_auc(held_out["spam"], held_out["good"])
    assert scores.spam_score.between(0, 1).all()
    assert auc >= 0.85
    assert notes(spark, tmp_path / "model")["held_out_auc"] == pytest.approx(auc)


def test_visit_model_on_held_out_targets(spark, data_dir, tmp_path):
    predictions = learning.visit_model(spark, f"{data_dir}/sf0.01", tmp_path).toPandas()
    held_out = predictions[predictions.split == "test"]
    mse = ((held_out.prediction - held_out.target) ** 2).mean()
    assert np.isfinite(predictions.prediction).all()
    assert mse <= 0.45 * held_out.target.var()
    assert notes(spark, tmp_path / "model")["held_out_mse"] == pytest.approx(mse)


@pytest.mark.parametrize(
    "held_out", ["id % 3 = 0", "true"], ids=["a third", "everything"]
)
def test_held_out_labels_do_not_leak_into_scores(spark, odd_crawl, held_out):
    crawl = Crawl(spark, odd_crawl)

    def fit_and_score(labels):
        fit = classify_spam(crawl.links, crawl.sited_nodes, labels, expr(held_out))
        return collect_by_key(fit.predictions.select("id", "spam_score"))

    assert fit_and_score(crawl.labels) == pytest.approx(
        fit_and_score(crawl.labels.where(f"NOT {held_out}"))
    )


def test_held_out_targets_do_not_leak_into_predictions(spark, odd_crawl):
    crawl = Crawl(spark, odd_crawl)
    held_out = col("id") % 3 == 0

    def fit_and_predict(visits):
        fit = predict_visits(crawl.links, crawl.sited_nodes, visits, held_out)
        return collect_by_key(fit.predictions.select("id", "prediction"))

    visits = crawl.vector("visits")
    assert fit_and_predict(visits) == pytest.approx(
        fit_and_predict(visits.where(~held_out))
    )
    assert set(fit_and_predict(visits.where(held_out)).values()) == {0}


def test_model_save_load_round_trip(spark, tmp_path):
    model = LinearModel(0.1 + 0.2, {"log_rank": -1 / 3, "site_mean": 2.0})
    model.save(spark, tmp_path, held_out_auc=None)
    assert LinearModel.load(spark, tmp_path) == model


def test_link_suggestion_recall_on_future_links(spark, data_dir, tmp_path):
    crawl_dir = f"{data_dir}/sf0.01"
    suggestions = collect_by_pair(
        learning.link_suggestions(spark, crawl_dir, tmp_path).drop("position")
    )
    new_links = run_sql(
        f"""WITH {sql.GRAPH}
        SELECT src, dst FROM edge_changes WHERE op = 'set' AND src <> dst AND {sql.VALID_ENDPOINTS_FILTER}
        EXCEPT SELECT src, dst FROM links""",
        crawl_dir,
    )
    recall = np.mean(
        [pair in suggestions for pair in zip(*new_links.to_pydict().values())]
    )
    assert recall >= 0.18
    assert notes(spark, tmp_path / "model")["share_foreseen"] == pytest.approx(recall)


def test_link_suggestions_match_brute_force_top_k(spark, folder):
    crawl = Crawl(spark, folder)
    graph = SmallGraph.collect(crawl.nodes, crawl.links.where("src <> dst"))
    sites = collect_by_key(crawl.sited_nodes)
    site_sizes = collect_by_key(crawl.pages.groupBy("site_id").count())
    fit = suggest_links(crawl.links, crawl.sited_nodes, 3)

    def score_pair(src, dst):
        same_site = sites[src] is not None and sites[src] == sites[dst]
        features = {
            "popularity": math.log1p(len(graph.predecessors[dst])),
            "site_affinity": same_site * math.log(len(sites) / site_sizes[sites[src]]),
            "links_back": dst in graph.predecessors[src],
            "activity": math.log1p(len(graph.successors[src])),
        }
        margin = sum(
            fit.model.coefficients[name] * value for name, value in features.items()
        )
        return 1 / (1 + math.exp(-margin - fit.model.intercept))

    expected_scores = {}
    for src in graph.ids:
        candidates = set(graph.ids) - graph.successors[src] - {src}
        for position, value in enumerate(
            sorted(score_pair(src, dst) for dst in candidates)[:-4:-1], 1
        ):
            expected_scores[src, position] = value
    rows = fit.predictions.collect()
    assert {(row.src, row.position): row.score for row in rows} == pytest.approx(
        expected_scores
    )
    assert not any(
        row.dst == row.src or row.dst in graph.successors[row.src] for row in rows
    )


def test_reported_modularity_matches_community_assignments(
    spark, folder, odd_crawl, tmp_path
):
    crawl = Crawl(spark, folder)
    members = learning.link_communities(spark, folder, tmp_path).toPandas()
    groups = members.groupby("community").id
    modularity = SmallGraph.collect(crawl.nodes, crawl.links).modularity(
        dict(zip(members.id, members.community))
    )
    assert (groups.transform("min") == members.community).all()
    assert (groups.transform("size") == members.community_size).all()
    # The edge-case crawl has random links, so its community structure is weaker.
    assert modularity >= (0.2 if folder == odd_crawl else 0.35)
    assert notes(spark, tmp_path / "communities")["modularity"] == pytest.approx(
        modularity
    )


def test_cliques_form_separate_communities_and_isolated_nodes_are_singletons(spark):
    clique_edges = [
        (base + i, base + j) for base in (0, 5) for i in range(5) for j in range(i)
    ]
    clustering = find_communities(
        edge_table([*clique_edges, (0, 5), (10, 10)]), spark.range(12)
    )
    expected = {n: (n // 5 * 5, 5) for n in range(10)} | {10: (10, 1), 11: (11, 1)}
    assert collect_by_key(clustering.members) == expected
    assert collect_by_key(find_communities(edge_table([]), spark.range(1)).members) == {
        0: (0, 1)
    }


def test_communities_merge_while_modularity_improves(spark):
    ring = edge_table([(n, (n + 1) % 2000) for n in range(2000)])
    assert find_communities(ring, spark.range(2000)).modularity > 0.95


def test_embeddings_distinguish_held_out_links_from_random_pairs(spark, data_dir):
    crawl = Crawl(spark, f"{data_dir}/sf0.01")
    rng = random.Random(0)
    is_held_out = ((col("src") + col("dst")) % 9 == 0) & (col("src") != col("dst"))
    embeddings = collect_by_key(
        embed_nodes(crawl.links.where(~is_held_out), crawl.nodes)
    )
    held_out_edges = crawl.links.where(is_held_out).collect()
    positive_scores = [
        np.dot(embeddings[edge.src], embeddings[edge.dst]) for edge in held_out_edges
    ]
    negative_scores = [
        np.dot(embeddings[edge.src], embeddings[rng.choice(held_out_edges).dst])
        for edge in held_out_edges
    ]
    assert roc_auc(positive_scores, negative_scores) >= 0.75


def test_every_node_has_unit_norm_embedding(spark, odd_crawl):
    embeddings = collect_by_key(learning.node_embeddings(spark, odd_crawl))
    assert len(embeddings) == Crawl(spark, odd_crawl).nodes.count()
    assert np.linalg.norm(list(embeddings.values()), axis=1) == pytest.approx(1)
