"""Made-up results-API payloads for tests: invented drivers, teams and races."""

from __future__ import annotations

import datetime as dt
import json

from paddock import schemas


def driver(code: str, number: str, **extra) -> dict:
    d = {"driverId": f"drv_{code.lower()}", "permanentNumber": number, "code": code,
         "givenName": f"Given{code}", "familyName": f"Family{code}",
         "dateOfBirth": "1999-01-02", "nationality": "Nowhere"}
    d.update(extra)
    return d


def team(tid: str, name: str | None = None) -> dict:
    return {"constructorId": tid, "name": name or tid.title(), "nationality": "Nowhere"}


def race(season: int, rnd: int, date: str, entries_key: str, entries: list, **extra) -> dict:
    r = {"season": str(season), "round": str(rnd), "raceName": f"Race {rnd}",
         "Circuit": {"circuitId": f"c{rnd}", "circuitName": f"Circuit {rnd}",
                     "Location": {"locality": "Town", "country": "Land"}},
         "date": date, "time": "15:00:00Z", entries_key: entries}
    r.update(extra)
    return r


def result(code, number, tid, position, points, grid="1", status="Finished", fastest=None):
    e = {"number": number, "position": str(position), "points": points, "grid": grid,
         "status": status, "Driver": driver(code, number), "Constructor": team(tid)}
    if fastest:
        e["FastestLap"] = {"Time": {"time": fastest}}
    return e


def quali(code, number, tid, position, **times):
    e = {"number": number, "position": str(position), "Driver": driver(code, number),
         "Constructor": team(tid)}
    e.update(times)
    return e


def body(season: int, rnd: int, races: list) -> str:
    return json.dumps({"MRData": {"series": "f9", "RaceTable": {
        "season": str(season), "round": str(rnd), "Races": races}}})


def landed(spark, rows):
    """rows: (fetch_id, season, round, endpoint, status, fetched_at, body)."""
    data = [(fid, "f9", str(season), str(rnd), ep, f"https://example.invalid/{fid}", status,
             dt.datetime.fromisoformat(at), b)
            for fid, season, rnd, ep, status, at, b in rows]
    return spark.createDataFrame(data, schemas.RACE_PAYLOADS)
