"""Podium chances and driver ratings on made-up races."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.sources import payloads as pl
from tests.helpers import data_root
from tests.payload_fixtures import body, landed, race, result


def current(spark, *races, kind="results"):
    """Current payloads of made-up races: (season, round, date, entries)."""
    key = "Results" if kind == "results" else "QualifyingResults"
    rows = [(i, season, rnd, kind, 200, "2030-01-01 00:00:00",
             body(season, rnd, [race(season, rnd, date, key, entries)]))
            for i, (season, rnd, date, entries) in enumerate(races)]
    return pl.current_payloads(pl.good_payloads(pl.classify_payloads(landed(spark, rows))))


def field(order, n=8):
    """Entries that finish in ``order``, listed so; grid slot and team belong to the driver."""
    return [result(code, str(i), f"t{ord(code[0]) % 4}", place, "1", grid=str(ord(code[0]) - 64))
            for i, (place, code) in enumerate(zip(range(1, n + 1), order))]


CODES = [c * 3 for c in "ABCDEFGH"]


def chances(df):
    return {(r.race_round, r.driver_ref[-3:].upper()): r.podium_chance for r in df.collect()}


def test_forecast_beats_equal_chances(spark):
    found = jobs.podium_forecast(spark, data_root("sf0.1"))
    races = found.groupBy("series", "season_year", "race_round").agg(F.count("*").alias("cars"))
    missed = found.join(races, races.columns[:3]).agg(
        F.avg(F.pow(F.col("podium_chance") - F.col("podium").cast("int"), 2)),
        F.avg(F.pow(3 / F.col("cars") - F.col("podium").cast("int"), 2))).first()
    assert missed[0] < 0.8 * missed[1]


def likeliest(duels):
    """Ratings by Newton's method; ``duels`` are (winner, loser) pairs."""
    names = sorted({d for pair in duels for d in pair})
    r = np.zeros(len(names))
    pairs = [(names.index(a), names.index(b)) for a, b in duels]
    for _ in range(50):
        slope, curve = -r, np.eye(len(r))
        for a, b in pairs:
            lost = 1 / (1 + math.exp(r[a] - r[b]))
            step = np.zeros(len(r))
            step[a], step[b] = 1, -1
            slope = slope + lost * step
            curve += lost * (1 - lost) * np.outer(step, step)
        r = r + np.linalg.solve(curve, slope)
    return dict(zip(names, np.exp(r)))
