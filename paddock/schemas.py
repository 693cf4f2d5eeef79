"""Declared schemas of the landed inputs.

Payload bodies are parsed with an explicit schema in which every leaf is a
string, exactly as the results API sends them; nothing is inferred. Session
tables are read by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S) for n in names]


DRIVER = T.StructType(_strings(
    "driverId", "permanentNumber", "code", "url", "givenName", "familyName",
    "dateOfBirth", "nationality"))

CONSTRUCTOR = T.StructType(_strings("constructorId", "url", "name", "nationality"))

QUALIFYING_ENTRY = T.StructType([
    *_strings("number", "position", "Q1", "Q2", "Q3"),
    T.StructField("Driver", DRIVER),
    T.StructField("Constructor", CONSTRUCTOR),
])

RESULT_ENTRY = T.StructType([
    *_strings("number", "position", "positionText", "points", "grid", "laps", "status"),
    T.StructField("Driver", DRIVER),
    T.StructField("Constructor", CONSTRUCTOR),
    T.StructField("Time", T.StructType(_strings("millis", "time"))),
    T.StructField("FastestLap", T.StructType([
        *_strings("rank", "lap"),
        T.StructField("Time", T.StructType(_strings("time"))),
    ])),
])

CIRCUIT = T.StructType([
    *_strings("circuitId", "url", "circuitName"),
    T.StructField("Location", T.StructType(_strings("lat", "long", "locality", "country"))),
])

RACE = T.StructType([
    *_strings("season", "round", "url", "raceName", "date", "time"),
    T.StructField("Circuit", CIRCUIT),
    T.StructField("QualifyingResults", T.ArrayType(QUALIFYING_ENTRY)),
    T.StructField("Results", T.ArrayType(RESULT_ENTRY)),
])

CORRUPT_FIELD = "_corrupt_body"

BODY = T.StructType([
    T.StructField("MRData", T.StructType([
        *_strings("xmlns", "series", "url", "limit", "offset", "total"),
        T.StructField("RaceTable", T.StructType([
            *_strings("season", "round"),
            T.StructField("Races", T.ArrayType(RACE)),
        ])),
    ])),
    T.StructField(CORRUPT_FIELD, S),
])

# The landed table of results-API fetches.
RACE_PAYLOADS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("series", S),
    T.StructField("season", S),
    T.StructField("round", S),
    T.StructField("endpoint", S),
    T.StructField("url", S),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", S),
])

# Key columns shared by the session tables.
SESSION_KEY = ["series", "season_year", "race_round", "session_type"]
CAR_KEY = SESSION_KEY + ["DriverNumber"]
LAP_KEY = CAR_KEY + ["LapNumber"]
RACE_KEY = ["series", "season_year", "race_round"]

ENDPOINTS = ("qualifying", "results")
