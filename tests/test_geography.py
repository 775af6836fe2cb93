"""These tests use a small leaf size so that a few hundred sites exercise the deep levels of the spatial index."""

import random

import pytest

from tests.brute_force import components, haversine_km
from tests.support import frame, rows
from wattmart.analytics.geography import campus_clusters, nearest_competitor


@pytest.fixture(scope="module")
def sites() -> list[dict]:
    """Generate a sparse cluster around a dense one, co-located sites, a one-company cluster and a high-latitude chain."""
    rng = random.Random(4)
    locations = [
        (rng.gauss(39, 0.06), rng.gauss(-77, 0.08), rng.choice("AAABC"))
        for _ in range(250)
    ]
    locations += [
        (rng.gauss(39.02, 0.002), rng.gauss(-77, 0.002), rng.choice("AB"))
        for _ in range(60)
    ]
    locations += [(39.05, -77.05, f"tenant {i % 20}") for i in range(40)]
    locations += [(rng.gauss(45, 0.01), rng.gauss(-120, 0.01), "A") for _ in range(40)]
    locations += [(70.9, -180 + 0.026 * i, "AB"[i % 2]) for i in range(30)]
    rng.shuffle(locations)
    return [
        {
            "datacenter_id": site_id,
            "latitude": round(latitude, 8),
            "longitude": round(longitude, 8),
            "company": company,
            "capacity_mw": site_id,
        }
        for site_id, (latitude, longitude, company) in enumerate(locations)
    ]


def test_nearest_competitor_matches_brute_force(spark, sites):
    actual = rows(nearest_competitor(frame(spark, "datacenters", sites), leaf_points=6))
    for site, (_, competitor_count, competitor_mw, nearest_id, nearest_km) in zip(
        sites, actual, strict=True
    ):
        distances = {
            other["datacenter_id"]: haversine_km(site, other)
            for other in sites
            if other["company"] != site["company"]
        }
        nearby = {other_id: km for other_id, km in distances.items() if km <= 10}
        assert (competitor_count, float(competitor_mw)) == (len(nearby), sum(nearby))
        assert nearest_id == min(
            nearby,
            key=lambda other_id: (round(nearby[other_id], 6), other_id),
            default=None,
        )
        assert nearest_km == pytest.approx(nearby.get(nearest_id), abs=1e-9)


def test_campus_clusters_match_brute_force(spark, sites):
    edges = [
        (a["datacenter_id"], b["datacenter_id"])
        for a in sites
        for b in sites
        if haversine_km(a, b) <= 1
    ]
    campuses_df = campus_clusters(frame(spark, "datacenters", sites), leaf_points=3)
    assert dict(rows(campuses_df, "datacenter_id", "campus_id")) == components(
        range(len(sites)), edges
    )
