"""Normalised model: entity and link tables, and championship standings.

Entities use the payloads' natural ids. An entity's attributes come from the
newest payload that names it (latest fetched_at, then larger fetch_id, then
the results endpoint), picked with a grouped max over a struct that leads
with that ordering, so a frequent entity pre-aggregates on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import strip_utc_suffix, to_date, to_int
from paddock.sources.payloads import flatten_entries, race_rows

RACE_KEY = ["series", "season_year", "race_round"]


def _newest(df: DataFrame, key: str, attrs: dict, extra_order=()) -> DataFrame:
    order = [F.col("fetched_at"), F.col("fetch_id"),
             (F.col("endpoint") == "results").alias("is_results"), *extra_order]
    best = F.max(F.struct(*order, *[e.alias(n) for n, e in attrs.items()])).alias("_best")
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{n}").alias(n) for n in attrs]))


def normalize_circuits(current: DataFrame) -> DataFrame:
    """One row per circuit id with its name, locality and country."""
    races = race_rows(current).withColumn("circuit_ref", F.col("race.Circuit.circuitId"))
    c = F.col("race.Circuit")
    return _newest(races, "circuit_ref", {
        "circuit_name": c["circuitName"],
        "locality": c["Location"]["locality"],
        "country": c["Location"]["country"],
    })


def normalize_races(current: DataFrame) -> DataFrame:
    """One row per race of the current results payloads, with its circuit id."""
    race = F.col("race")
    return race_rows(current.filter(F.col("endpoint") == "results")).select(
        *RACE_KEY, race["raceName"].alias("race_name"), to_date(race["date"]).alias("race_date"),
        strip_utc_suffix(race["time"]).alias("race_time"),
        race["Circuit"]["circuitId"].alias("circuit_ref"))


def _entries(current: DataFrame) -> DataFrame:
    return flatten_entries(current)


def normalize_drivers(current: DataFrame) -> DataFrame:
    """One row per driver id with code, names, nationality, birth date and number."""
    entries = _entries(current).withColumn("driver_ref", F.col("entry.Driver.driverId"))
    d = F.col("entry.Driver")
    return _newest(entries, "driver_ref", {
        "code": d["code"], "forename": d["givenName"], "surname": d["familyName"],
        "nationality": d["nationality"], "date_of_birth": to_date(d["dateOfBirth"]),
        "permanent_number": d["permanentNumber"],
    })


def normalize_teams(current: DataFrame) -> DataFrame:
    """One row per constructor id with its name and nationality, text as given."""
    entries = _entries(current).withColumn("team_ref", F.col("entry.Constructor.constructorId"))
    c = F.col("entry.Constructor")
    return _newest(entries, "team_ref", {"team_name": c["name"], "nationality": c["nationality"]},
                   extra_order=[(-F.col("entry_index")).alias("first_entry")])


def link_driver_qualifying(current: DataFrame) -> DataFrame:
    """Driver x qualifying session; a driver listed twice keeps the better position."""
    q = flatten_entries(current.filter(F.col("endpoint") == "qualifying"), "QualifyingResults")
    pos = to_int(F.col("entry.position"))
    best = F.min(F.struct(pos.isNull().alias("no_pos"), pos.alias("quali_pos"),
                          F.col("entry_index"),
                          F.col("entry.Constructor.constructorId").alias("team_ref")))
    return (q.withColumn("driver_ref", F.col("entry.Driver.driverId"))
            .groupBy("driver_ref", *RACE_KEY).agg(best.alias("_b"))
            .select("driver_ref", *RACE_KEY, "_b.team_ref", "_b.quali_pos"))


def result_entries(current: DataFrame) -> DataFrame:
    """Result entries with driver and team ids, exact points and the win flag."""
    r = flatten_entries(current.filter(F.col("endpoint") == "results"), "Results")
    return r.select(
        *RACE_KEY, "entry_index",
        F.col("entry.Driver.driverId").alias("driver_ref"),
        F.col("entry.Constructor.constructorId").alias("team_ref"),
        F.col("entry.points").try_cast("decimal(6,1)").alias("points"),
        (to_int(F.col("entry.position")) == 1).alias("win"))


def link_race_team(current: DataFrame) -> DataFrame:
    """Teams of each race, with their number of cars and exact points."""
    return (result_entries(current).groupBy(*RACE_KEY, "team_ref")
            .agg(F.count(F.lit(1)).cast("int").alias("cars"),
                 F.sum("points").cast("decimal(8,1)").alias("points")))


def standings(entries: DataFrame, races: DataFrame, competitor: str) -> DataFrame:
    """Championship table as of each race, for ``competitor`` ('driver_ref' or 'team_ref').

    ``entries`` hold RACE_KEY, the competitor, ``points`` and ``win``;
    ``races`` hold RACE_KEY and ``race_date``. A competitor appears from its
    first race of the season and carries its total through races it misses;
    totals restart each season. Ranked by points, then wins, both descending;
    ties share a rank and the next rank skips.
    """
    season = ["series", "season_year"]
    per_race = (entries.groupBy(*RACE_KEY, competitor)
                .agg(F.sum("points").alias("race_points"),
                     F.max(F.col("win").cast("int")).alias("race_win")))
    first = per_race.groupBy(*season, competitor).agg(F.min("race_round").alias("first_round"))
    race_list = races.groupBy(*RACE_KEY).agg(F.min("race_date").alias("race_date"))
    # One row per competitor and race of the season from its first race on:
    # exactly the rows of the result, no wider.
    grid = (first.join(race_list, season)
            .filter(F.col("race_round") >= F.col("first_round"))
            .drop("first_round"))
    rows = grid.join(per_race, [*RACE_KEY, competitor], "left")
    running = (Window.partitionBy(*season, competitor).orderBy("race_round")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = rows.select(
        *RACE_KEY, "race_date", competitor,
        F.sum(F.coalesce("race_points", F.lit(0))).over(running).cast("decimal(8,1)")
        .alias("points"),
        F.sum(F.coalesce("race_win", F.lit(0))).over(running).cast("int").alias("wins"))
    ranking = Window.partitionBy(*RACE_KEY).orderBy(F.col("points").desc(), F.col("wins").desc())
    return totals.withColumn("position", F.rank().over(ranking).cast("int")).select(
        *RACE_KEY, "race_date", competitor, "points", "wins", "position")


def driver_standings(calendar: DataFrame, current: DataFrame) -> DataFrame:
    """Drivers' championship as of each calendar race."""
    return standings(result_entries(current), calendar, "driver_ref")


def constructor_standings(calendar: DataFrame, current: DataFrame) -> DataFrame:
    """Constructors' championship as of each calendar race; a race counts as a
    win when any of the team's entries won it."""
    return standings(result_entries(current), calendar, "team_ref")
