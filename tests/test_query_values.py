"""Predictions agree with the fitted weights applied by hand, and previews show stored rows."""

from collections import Counter, defaultdict

import pytest

from tabular_insights.config import read_table
from tabular_insights.plans import listing_queries as lq
from tabular_insights.plans import basket_queries as bq
from tabular_insights.plans import sample_queries as sq
from tabular_insights.sources.samples import MEASURES


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def classifier(rows):
    """A function from measures to the best label, from rows of fitted weights."""
    weights = defaultdict(dict)
    for r in rows:
        weights[r["label"]][r["term"]] = r["coefficient"]

    def best(sample):
        if any(sample[m] is None for m in MEASURES):
            return None
        return max(weights, key=lambda c: weights[c]["intercept"] + sum(weights[c][m] * sample[m] for m in MEASURES))

    return best


def test_predicted_indices(spark, folder):
    best = classifier(sq.l1_coefficients(spark, folder).collect())
    index = {r.label: r.label_index for r in sq.label_index(spark, folder).collect()} | {None: None}
    new = read_table(spark, folder, "new_samples").collect()
    assert Counter(r.Class for r in sq.predictions_file(spark, folder).collect()) == Counter(index[best(r)] for r in new)
    probes = sq.probe_scores(spark, folder).collect()
    assert len(probes) == 2 and [r.Class for r in probes] == [index[best(r)] for r in probes]


def test_names_from_the_prototype(spark, folder):
    best = classifier(sq.l2_coefficients(spark, folder).collect())
    found = {r.sample_id: r.predicted_class for r in sq.run_prototype_classifier(spark, folder).collect()}
    assert found == {r.sample_id: best(r) for r in read_table(spark, folder, "new_samples").collect()}


@pytest.mark.parametrize("preview, whole", [
    (sq.show_samples, sq.read_samples), (lq.show_listings, lq.all_listings), (bq.show_baskets, bq.parsed_baskets),
], ids=["samples", "listings", "baskets"])
def test_previews_show_stored_rows(spark, folder, preview, whole):
    shown = preview(spark, folder)
    rows = shown.collect()
    stored = Counter(map(str, whole(spark, folder).select(shown.columns).collect()))
    assert len(rows) == 5 and not Counter(map(str, rows)) - stored
