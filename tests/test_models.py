"""Learning jobs: held-out accuracy of the nowcast and the fixed-point
property of the climate zones."""

import numpy as np

from gustline.operators.models import PROFILE_FEATURES, daily_profiles, nowcast_holdout, station_climate_clusters
from gustline.sources.tables import read_messages


def test_nowcast_beats_persistence_on_held_out_hours(spark, small_dir):
    r = nowcast_holdout(read_messages(spark, small_dir)).first()
    assert r.n_test > 100
    assert r.rmse_model < r.rmse_persistence


def test_zones_are_settled(spark, small_dir):
    m = read_messages(spark, small_dir)
    zones = station_climate_clusters(m, k=4).collect()
    n_places = daily_profiles(m).count()
    assert len(zones) == n_places
    x = np.array([[getattr(z, f) for f in PROFILE_FEATURES] for z in zones])
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([z.zone for z in zones])
    centres = {k: x[labels == k].mean(axis=0) for k in set(labels)}
    # Settled k-means: every place is nearest to the centre of its own zone.
    keys = sorted(centres)
    dist = np.stack([((x - centres[k]) ** 2).sum(axis=1) for k in keys], axis=1)
    nearest = np.array(keys)[dist.argmin(axis=1)]
    assert (nearest == labels).mean() > 0.99
