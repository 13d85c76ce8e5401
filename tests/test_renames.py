"""Check page rename detection against brute force on a synthetic site with a shared menu."""

from unittest import mock

import numpy as np
import pytest

from sitedelta.operators import renames
from tests.checks import assert_rows

MENU_LINKS = 6


def weights(rng, num_pages, max_weight):
    """Generate a shared-link weight matrix and the weight of one unique link per page.

    Shared links cover both directions of three menu pages, plus one random link per page.
    """
    matrix = np.zeros((num_pages, MENU_LINKS + 40), int)
    matrix[:, :MENU_LINKS] = rng.integers(0, max_weight + 1, (num_pages, MENU_LINKS))
    matrix[
        np.arange(num_pages), rng.integers(MENU_LINKS, matrix.shape[1], num_pages)
    ] = rng.poisson(1, num_pages)
    return matrix, rng.poisson(1, num_pages)


def brute_force_matches(old_weights, new_weights):
    (before, unique_before), (after, unique_after) = old_weights, new_weights
    shared_counts = (before > 0).astype(float) @ (after > 0).T
    intersection = np.array([np.minimum(row, after).sum(axis=1) for row in before])
    union = (
        (before.sum(axis=1) + unique_before)[:, None]
        + after.sum(axis=1)
        + unique_after
        - intersection
    )
    similarity = np.where(shared_counts >= 3, intersection / np.maximum(union, 1), 0)
    for i, j in enumerate(similarity.argmax(axis=1)):
        if similarity[i, j] and similarity[:, j].argmax() == i:
            yield f"removed {i:04}", f"added {j:04}", int(shared_counts[i, j]), float(
                similarity[i, j]
            )


@pytest.mark.parametrize(("pages", "heaviest"), [(2000, 20), (600, 2)])
def test_candidate_pruning_preserves_mutual_best_matches(spark, pages, heaviest):
    rng, rows = np.random.default_rng(0), []
    weights_by_status = {
        status: weights(rng, pages, heaviest) for status in ("removed", "added")
    }
    for status, (matrix, unique_weights) in weights_by_status.items():
        for i, (shared, unique) in enumerate(
            zip(matrix.tolist(), unique_weights.tolist())
        ):
            page = f"{status} {i:04}"
            links = [*enumerate(shared), (page, unique)]
            rows += [
                (status, page, str(link), weight) for link, weight in links if weight
            ]
    links = spark.createDataFrame(
        rows, "status string, page string, link string, moves long"
    )
    with mock.patch.object(renames, "_scored", wraps=renames._scored) as score_spy:
        actual_df = renames.find_mutual_best_matches(links)
    assert_rows(actual_df, brute_force_matches(*weights_by_status.values()))
    assert score_spy.call_args.args[0].count() < 20 * pages
