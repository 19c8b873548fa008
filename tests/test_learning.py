import numpy as np

from tests.compare import collect_sorted_rows
from tests.made_up import at, comment, direction, entry, issue
from threadmill.learning import classifiers, responders, themes
from threadmill.operators.centres import load_centres

NEW = 200


def test_newer_issue_labels_do_not_leak_into_training(spark, tracker, warehouse):
    train = [
        issue(1, title="disk", labels=["area/io"]),
        issue(2, title="menu", labels=["area/ui"]),
    ]
    holdout = [
        issue(n, title="disk", labels=["area/ui"], created=NEW) for n in range(3, 9)
    ]
    predictions_df = classifiers.predict_issue_area(
        spark, tracker(issues=train + holdout), warehouse.root
    )
    assert set(
        collect_sorted_rows(predictions_df, "predicted_area", "actual_area")
    ) == {("area/io", "area/ui")}
    assert warehouse.journal("reports/predict_issue_area").last() == {"accuracy": 0.0}


def test_scored_issue_outcomes_do_not_leak_into_training(spark, tracker, warehouse):
    issues = [
        issue(1, title="typo", closed_at=at(30)),
        issue(2, title="rewrite", closed_at=at(30.001)),
        issue(3, title="typo", created=NEW, repo="never/seen", body=None),
        issue(
            4,
            title="rewrite",
            created=NEW,
            repo="never/seen",
            body=None,
            closed_at=at(NEW),
        ),
    ]
    classifiers.predict_quick_close(spark, tracker(issues=issues), warehouse.root)
    assert warehouse.journal("reports/predict_quick_close").last() == {
        "area_under_roc": 0.0
    }


def test_stored_centroids_equal_cluster_means(spark, tracker, warehouse):
    vectors = [
        direction(2.0),
        direction(5.0),
        direction(0, 3.0, 4.0),
        direction(0, 4.0, 3.0),
    ]
    data_dir = tracker(issue_vectors=[entry(*pair) for pair in enumerate(vectors)])
    themes.cluster_issue_vectors(spark, data_dir, warehouse.root, k=2)
    centroids = load_centres(warehouse.table("cluster_centres"))
    assert sorted(centroids[:, :3].round(6).tolist()) == [[0, 0.7, 0.7], [1, 0, 0]]


def test_responder_recommendations_are_evaluated_against_count_baseline(
    spark, tracker, warehouse
):
    issues = [issue(1), issue(2), issue(3), issue(4, created=NEW)]
    comments = [
        comment(1, 1, "old"),
        comment(2, 2, "old"),
        comment(3, 3, "new", created=150),
    ]
    data_dir = tracker(
        issues=issues, issue_comments=[*comments, comment(4, 4, "new", created=NEW)]
    )
    responders.recommend_responders(
        spark, data_dir, warehouse.root, n=1, half_life_days=30
    )
    report = warehouse.journal("reports/recommend_responders").last()
    assert report == {"hit_rate": 1.0, "baseline_hit_rate": 0.0}
