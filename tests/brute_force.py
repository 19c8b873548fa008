"""Validate jobs that have no SQL definition against plain Python reference implementations.

Each check is named after its job and takes the job's output rows and the data directory. Model
quality thresholds are enforced only when there are enough rows to measure the metric.
"""

import hashlib
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import reference_rows, run_sql
from threadmill.definitions import sql_for
from threadmill.functions.people import BOTS, MAINTAINER_ROLES
from threadmill.functions.times import utc

TRAIN_CUTOFF = utc(2023, 6, 1)


def key(row: dict) -> tuple:
    return row["repo"], row["number"]


def index_by_key(rows: list[dict], key_func=key) -> dict:
    by_key = {key_func(row): row for row in rows}
    assert len(by_key) == len(rows), "a key occurs twice"
    return by_key


def group_by_column(rows: list[dict], column: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def words(text: str | None) -> list[str]:
    return [word.lower() for word in re.findall("[A-Za-z0-9]+", text or "")]


def first_word(text: str) -> str | None:
    return next(iter(words(text)), None)


def assert_encodes(vector: list | None, text: str | None) -> None:
    if text is None:
        assert vector is None
        return
    counts = np.zeros(768)
    for word in words(text):
        counts[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % 768] += 1
    assert np.allclose(vector, counts / (np.linalg.norm(counts) or 1), atol=1e-6)


def reference_rows_before(data_dir: str, name: str, cutoff_date: str) -> list[dict]:
    """Evaluate a SQL definition using only the records fetched before `cutoff_date`."""
    ctes = ", ".join(
        f"{table} AS (FROM main.{table} WHERE fetched_at < '{cutoff_date}')"
        for table in ("issues", "issue_comments", "user_profiles")
    )
    return run_sql(data_dir, f"WITH {ctes} FROM ({sql_for(name)})").to_pylist()


def index_issue_text(rows, data_dir):
    wide_rows = reference_rows(data_dir, "issue_with_comments")
    issues = {key(row): row for row in wide_rows if row["issue_text"] is not None}
    assert index_by_key(rows).keys() == issues.keys()
    for row in rows:
        issue = issues[key(row)]
        assert (row["text"], row["subject"]) == (
            issue["issue_text"],
            first_word(issue["title"]),
        )
        assert_encodes(row["vector"], row["text"])


def embed_comments(rows, data_dir):
    comments = [
        row for row in reference_rows(data_dir, "current_comments") if not row["by_bot"]
    ]
    embedded = index_by_key(rows, lambda row: (row["comment_id"], row["repo"]))
    assert len(embedded) == len(comments)
    for comment in comments:
        row, body = embedded[comment["comment_id"], comment["repo"]], comment["body"]
        assert row["n_chars"] == (None if body is None else len(body))
        assert_encodes(row["vector"], body)


def reindex_changed_issues(rows, data_dir):
    def get_open_issue_bodies(issues):
        indexable = [
            row for row in issues if row["state"] == "open" and row["body"] is not None
        ]
        return {key(row): row["body"] for row in indexable}

    before = get_open_issue_bodies(
        reference_rows_before(data_dir, "current_issues", "2024-01-01")
    )
    after = get_open_issue_bodies(reference_rows(data_dir, "current_issues"))
    assert index_by_key(rows).keys() == before.keys() | after.keys()
    for row in rows:
        old = before.get(key(row))
        new = after.get(key(row))
        matched_action = "kept" if old == new else "reencoded"
        action = (
            "inserted" if old is None else "deleted" if new is None else matched_action
        )
        assert row["action"] == action
        assert_encodes(row["vector"], new)


def refresh_wide_table(rows, data_dir):
    before = group_by_column(
        reference_rows_before(data_dir, "issue_with_comments", "2024-05-25"), "repo"
    )
    after = group_by_column(reference_rows(data_dir, "issue_with_comments"), "repo")
    assert sorted(row["repo"] for row in rows) == sorted(before.keys() | after.keys())
    for row in rows:
        old = group_by_column(before[row["repo"]], "comment_id")
        new = group_by_column(after[row["repo"]], "comment_id")
        assert row == {
            "repo": row["repo"],
            "n_before": len(old),
            "n_after": len(new),
            "n_added": len(new.keys() - old.keys()),
            "n_removed": len(old.keys() - new.keys()),
            "n_changed": sum(
                old[comment_id] != new[comment_id]
                for comment_id in old.keys() & new.keys()
            ),
            "rewritten": old != new,
        }


def categorize_with_hosted_model(rows, data_dir):
    issues = index_by_key(reference_rows(data_dir, "current_issues"))
    assert index_by_key(rows).keys() == issues.keys()
    for row in rows:
        assert row["subject"] == first_word(issues[key(row)]["title"])
        assert row["model"] == "first-words"
        assert (row["error"] is None) == (row["subject"] is not None)


def get_area_label(issue: dict) -> str | None:
    areas = {name for name in issue["label_names"] if name and name.startswith("area/")}
    return areas.pop() if len(areas) == 1 else None


def semantic_search_with_model(rows, data_dir):
    """Check that each query's hits are topically consistent, using area labels as a proxy."""
    issues = index_by_key(reference_rows(data_dir, "current_issues"))
    area_matches = []
    for hits in group_by_column(rows, "request_id").values():
        assert_ranked(hits, key)
        areas = [area for hit in hits if (area := get_area_label(issues[key(hit)]))]
        area_matches += [a == b for a, b in zip(areas, areas[1:])]
    assert len(area_matches) < 50 or np.mean(area_matches) > 0.5
    title_words = {
        word for issue in issues.values() for word in words(issue["title"].lower())
    }
    requests = run_sql(
        data_dir, "FROM search_requests WHERE query_text IS NOT NULL"
    ).to_pylist()
    answerable = [
        row for row in requests if title_words & set(words(row["query_text"].lower()))
    ]
    assert {row["request_id"] for row in answerable} <= {
        row["request_id"] for row in rows
    }


def load_normalized_vectors(data_dir: str, table: str) -> tuple[list[dict], np.ndarray]:
    """Return the rows that have a valid vector, along with their L2-normalized vectors."""
    rows = [
        row
        for row in run_sql(
            data_dir, f"FROM {table} WHERE len(vector) = 768"
        ).to_pylist()
        if np.isfinite(np.array(row["vector"], float)).all() and any(row["vector"])
    ]
    vectors = np.array([row["vector"] for row in rows]).reshape(-1, 768)
    return rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def assert_ranked(hits: list[dict], tiebreak) -> None:
    index_by_key(hits, tiebreak)
    sorted_hits = sorted(hits, key=lambda hit: (-round(hit["score"], 6), tiebreak(hit)))
    assert [hit["rank"] for hit in sorted_hits] == list(range(1, len(hits) + 1))


def assert_recall(
    hit_lists, scores: np.ndarray, entries, id_col: str, k: int, least: float
):
    """Assert that hits are scored and ranked correctly and that recall@k reaches `least`.

    `scores` has one row per hit list and one column per entry; -inf marks excluded entries.
    """
    index_by_id = {row["entry_id"]: i for i, row in enumerate(entries)}
    n_correct = n_expected = 0
    for hits, true_scores in zip(hit_lists, scores):
        top_scores = np.sort(true_scores[np.isfinite(true_scores)])[-k:].round(6)
        assert len(hits) <= k
        assert_ranked(hits, lambda hit: hit[id_col])
        assert all(
            abs(hit["score"] - true_scores[index_by_id[hit[id_col]]]) < 1e-9
            for hit in hits
        )
        n_correct += sum(round(hit["score"], 6) >= top_scores[0] for hit in hits)
        n_expected += len(top_scores)
    assert n_correct >= least * n_expected


def approx_search_vectors(rows, data_dir):
    entries, vectors = load_normalized_vectors(data_dir, "issue_vectors")
    requests, queries = load_normalized_vectors(data_dir, "search_requests")
    hits = group_by_column(rows, "request_id")
    hit_lists = [hits.pop(request["request_id"], []) for request in requests]
    assert not hits
    assert_recall(hit_lists, queries @ vectors.T, entries, "entry_id", k=10, least=0.9)


def approx_related_issues(rows, data_dir):
    entries, vectors = load_normalized_vectors(data_dir, "issue_vectors")
    issue_ids = np.array([row["issue_id"] for row in entries])
    scores = np.where(issue_ids[:, None] == issue_ids, -np.inf, vectors @ vectors.T)
    hits = group_by_column(rows, "entry_id")
    hit_lists = [hits.pop(row["entry_id"], []) for row in entries]
    assert not hits
    assert_recall(hit_lists, scores, entries, "neighbour_id", k=5, least=0.85)


def approx_duplicate_issues(rows, data_dir):
    entries, vectors = load_normalized_vectors(data_dir, "issue_vectors")
    scores, expected = vectors @ vectors.T, {}
    for i, j in np.argwhere(scores.round(6) >= 0.95):
        a, b = entries[i], entries[j]
        pair = (a["entry_id"], b["entry_id"], a["repo"], a["issue_id"], b["issue_id"])
        if (
            pair[0] < pair[1]
            and a["repo"] == b["repo"]
            and a["issue_id"] != b["issue_id"]
        ):
            expected[pair] = scores[i, j]
    for pair, row in index_by_key(rows, lambda row: tuple(row.values())[:5]).items():
        assert row["score"] == pytest.approx(expected[pair])
    assert len(expected) - len(rows) <= math.ceil(0.05 * len(expected))


def approx_active_commenters(rows, data_dir):
    logins = defaultdict(set)
    for row in reference_rows(data_dir, "comment_fetches"):
        if row["login"] is not None and not row["by_bot"]:
            for repo in (row["repo"], "*"):
                for period in (str(row["created_at"].year), "all"):
                    logins[repo, period].add(row["login"])
    estimates = index_by_key(rows, lambda row: (row["repo"], row["period"]))
    assert estimates.keys() == logins.keys()
    for group, row in estimates.items():
        assert row["n_commenters"] == pytest.approx(len(logins[group]), rel=0.05, abs=2)


def approx_comment_delay_quantiles(rows, data_dir):
    issues = index_by_key(reference_rows(data_dir, "current_issues"))
    delays = defaultdict(list)
    for row in reference_rows(data_dir, "current_comments"):
        if key(row) in issues and row["created_at"] >= issues[key(row)]["created_at"]:
            delay = int(
                (row["created_at"] - issues[key(row)]["created_at"]).total_seconds()
            )
            delays[row["repo"]].append(delay)
            delays["*"].append(delay)
    assert sorted(row["repo"] for row in rows) == sorted(delays)
    for row in rows:
        values = sorted(delays[row["repo"]])
        assert row["n_delays"] == len(values)
        tolerance = 0.005 * len(values) + 1
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            first = bisect_left(values, row[name]) + 1
            last = bisect_right(values, row[name])
            assert (
                first <= last
                and first - tolerance <= quantile * len(values) <= last + tolerance
            )


def approx_heavy_commenters(rows, data_dir):
    counts = Counter(
        row["login"] for row in reference_rows(data_dir, "comment_fetches")
    )
    del counts[None]
    total = counts.total()
    reported = index_by_key(rows, lambda row: row["login"])
    assert {
        login for login, n in counts.items() if n >= 0.002 * total
    } <= reported.keys()
    for login, row in reported.items():
        assert counts[login] >= 0.001 * total
        assert abs(row["n_rows"] - counts[login]) <= math.ceil(0.001 * total)
        assert row["is_listed"] == (login in BOTS)


def participant_influence(rows, data_dir):
    edges = reference_rows(data_dir, "conversation_links")
    out_weights = Counter()
    for edge in edges:
        out_weights[edge["src"]] += edge["weight"]
    nodes = {edge[endpoint] for edge in edges for endpoint in ("src", "dst")}
    scores = {login: 1 / len(nodes) for login in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for login, score in scores.items() if login not in out_weights
        )
        contribs = {login: dangling_mass / len(nodes) for login in nodes}
        for edge in edges:
            contribs[edge["dst"]] += (
                scores[edge["src"]] * edge["weight"] / out_weights[edge["src"]]
            )
        scores = {login: 0.15 / len(nodes) + 0.85 * contribs[login] for login in nodes}
    assert len(rows) == len(scores)
    assert {row["login"]: row["score"] for row in rows} == pytest.approx(
        scores, rel=1e-10
    )


def bidirectional_edges(data_dir: str) -> list[tuple]:
    edges = [
        tuple(row.values()) for row in reference_rows(data_dir, "conversation_links")
    ]
    return edges + [(repo, dst, src, weight) for repo, src, dst, weight in edges]


def maintainer_distance(rows, data_dir):
    edges = bidirectional_edges(data_dir)
    unreachable = (math.inf, None)
    shortest = {(repo, login): unreachable for repo, login, _, _ in edges}
    for post in reference_rows(data_dir, "posts"):
        if (
            post["author_association"] in MAINTAINER_ROLES
            and (post["repo"], post["login"]) in shortest
        ):
            shortest[post["repo"], post["login"]] = (0, post["login"])
    previous = None
    while shortest != previous:
        previous = dict(shortest)
        for repo, src, dst, _ in edges:
            hops, nearest = shortest[repo, src]
            if nearest is not None:
                shortest[repo, dst] = min(shortest[repo, dst], (hops + 1, nearest))
    expected = {
        node + (path if path != unreachable else (None, None))
        for node, path in shortest.items()
    }
    assert len(rows) == len(expected)
    assert {tuple(row.values()) for row in rows} == expected


def modularity(edges: list[tuple], membership: dict) -> float:
    total_weight = sum(edge[-1] for edge in edges)
    internal_fraction = 0
    degree_fractions = Counter()
    for _, src, dst, weight in edges:
        internal_fraction += (
            (membership[src] == membership[dst]) * weight / total_weight
        )
        degree_fractions[membership[src]] += weight / total_weight
    return internal_fraction - sum(
        fraction**2 for fraction in degree_fractions.values()
    )


def participant_communities(rows, data_dir):
    edges = bidirectional_edges(data_dir)
    repo_weights = defaultdict(Counter)
    for repo, login, _, weight in edges:
        repo_weights[login][repo] += weight
    assert sorted(row["login"] for row in rows) == sorted(repo_weights)
    for name, members in group_by_column(rows, "community").items():
        assert name == min(row["login"] for row in members)
        assert {row["community_size"] for row in members} == {len(members)}
    baseline = {
        login: max(sorted(repos), key=repos.get)
        for login, repos in repo_weights.items()
    }
    detected = {row["login"]: row["community"] for row in rows}
    gain = modularity(edges, detected) - modularity(edges, baseline)
    assert gain >= (0.02 if len(rows) >= 50 else -1e-9)


def predict_issue_area(rows, data_dir):
    issues = reference_rows(data_dir, "current_issues")
    test_labels = {
        key(row): get_area_label(row)
        for row in issues
        if row["created_at"] >= TRAIN_CUTOFF
    }
    train_labels = {
        get_area_label(row) for row in issues if row["created_at"] < TRAIN_CUTOFF
    } - {None}
    assert {
        issue_key: row["actual_area"] for issue_key, row in index_by_key(rows).items()
    } == test_labels
    assert {row["predicted_area"] for row in rows} <= (train_labels or {None})
    labelled = [row for row in rows if row["actual_area"]]
    n_correct = sum(row["predicted_area"] == row["actual_area"] for row in labelled)
    if len(labelled) >= 200:
        assert n_correct >= max(
            map(len, group_by_column(labelled, "actual_area").values())
        ) + 0.15 * len(labelled)
    assert len(labelled) < 1000 or n_correct >= 0.7 * len(labelled)


def area_under_roc(rows: list[dict]) -> float:
    positives = np.array([row["probability"] for row in rows if row["closed_quickly"]])[
        :, None
    ]
    negatives = np.array(
        [row["probability"] for row in rows if not row["closed_quickly"]]
    )
    return np.mean(positives > negatives) + np.mean(positives == negatives) / 2


def predict_quick_close(rows, data_dir):
    expected = {
        key(row): row["closed_at"] is not None
        and (row["closed_at"] - row["created_at"]).total_seconds() <= 720 * 3600
        for row in reference_rows(data_dir, "current_issues")
        if TRAIN_CUTOFF <= row["created_at"] < utc(2024, 5, 1)
    }
    assert {
        issue_key: row["closed_quickly"]
        for issue_key, row in index_by_key(rows).items()
    } == expected
    assert all(0 <= row["probability"] <= 1 for row in rows)
    assert len(rows) < 300 or area_under_roc(rows) >= (
        0.67 if len(rows) >= 3000 else 0.58
    )


def classify_vector_subject(rows, data_dir):
    train_labels, test_labels = set(), {}
    for row in load_normalized_vectors(data_dir, "issue_vectors")[0]:
        subject = None if row["subject"] is None else row["subject"].lower().rstrip(".")
        if subject is not None and row["inserted_at"] < TRAIN_CUTOFF:
            train_labels.add(subject)
        else:
            test_labels[row["entry_id"]] = subject
    assert len(rows) == len(test_labels)
    assert {row["entry_id"]: row["actual_subject"] for row in rows} == test_labels
    assert {row["predicted_subject"] for row in rows} <= (train_labels or {None})
    labelled = [row for row in rows if row["actual_subject"]]
    is_correct = [row["predicted_subject"] == row["actual_subject"] for row in labelled]
    assert len(rows) < 100 or np.mean(is_correct) >= 0.7


def distances_to_centroids(vectors: np.ndarray, labels: list) -> np.ndarray:
    distances = np.zeros(len(vectors))
    for cluster in set(labels):
        mask = [label == cluster for label in labels]
        distances[mask] = np.linalg.norm(vectors[mask] - vectors[mask].mean(0), axis=1)
    return distances


def cluster_issue_vectors(rows, data_dir):
    entries, vectors = load_normalized_vectors(data_dir, "issue_vectors")
    assert len(rows) == len(entries)
    by_id = index_by_key(rows, lambda row: row["entry_id"])
    rows = [by_id[row["entry_id"]] for row in entries]
    clusters = [row["cluster"] for row in rows]
    sizes = Counter(clusters)
    assert set(clusters) <= set(range(12))
    assert all(row["cluster_size"] == sizes[row["cluster"]] for row in rows)
    assert len(set(zip(map(bytes, vectors), clusters))) == len(set(map(bytes, vectors)))
    distances = distances_to_centroids(vectors, clusters)
    assert np.allclose([row["distance"] for row in rows], distances, atol=1e-6)
    subjects = Counter(row["subject"] for row in entries if row["subject"] is not None)
    top_subjects = sorted(subjects, key=lambda subject: (-subjects[subject], subject))[
        :11
    ]
    baseline = [
        row["subject"] if row["subject"] in top_subjects else None for row in entries
    ]
    assert len(rows) < 100 or sum(distances**2) <= sum(
        distances_to_centroids(vectors, baseline) ** 2
    )


def discover_issue_topics(rows, data_dir):
    issues = reference_rows(data_dir, "current_issues")
    areas = {
        key(row): get_area_label(row)
        for row in issues
        if words(row["title"]) or words(row["body"])
    }
    assert index_by_key(rows).keys() == areas.keys()
    n_majority = 0
    for topic, members in group_by_column(rows, "topic").items():
        topic_words = members[0]["topic_words"]
        assert 0 <= topic < 12 and 1 <= len(set(topic_words)) == len(topic_words) <= 10
        assert all(row["topic_words"] == topic_words for row in members)
        member_areas = Counter(areas[key(row)] for row in members if areas[key(row)])
        n_majority += max(member_areas.values(), default=0)
    area_counts = Counter(filter(None, areas.values()))
    assert (
        area_counts.total() < 1000
        or n_majority >= max(area_counts.values()) + 0.1 * area_counts.total()
    )


def recommend_responders(rows, data_dir):
    issues = index_by_key(reference_rows(data_dir, "current_issues"))
    responders = defaultdict(set)
    history = defaultdict(lambda: defaultdict(set))
    for row in reference_rows(data_dir, "current_comments"):
        if key(row) in issues and row["login"] not in (
            None,
            issues[key(row)]["login"],
            *BOTS,
        ):
            responders[key(row)].add(row["login"])
            if row["created_at"] < TRAIN_CUTOFF:
                history[row["repo"]][row["login"]].add(row["number"])
    recommendations = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["rank"]):
        recommendations[key(row)].append(row["login"])
        assert row["rank"] == len(recommendations[key(row)])
    n_answered = n_hits = n_baseline_hits = 0
    for issue_key, issue in issues.items():
        if issue["created_at"] >= TRAIN_CUTOFF:
            ranked = sorted(
                (-len(answered), login)
                for login, answered in history[issue["repo"]].items()
            )
            eligible = [login for _, login in ranked if login != issue["login"]]
            predicted = recommendations.pop(issue_key, [])
            assert (
                len(predicted)
                == len(set(predicted) & set(eligible))
                == min(3, len(eligible))
            )
            n_answered += bool(responders[issue_key])
            n_hits += bool(responders[issue_key] & set(predicted))
            n_baseline_hits += bool(responders[issue_key] & set(eligible[:3]))
    assert not recommendations
    assert n_answered < 200 or n_hits >= 0.9 * n_baseline_hits
