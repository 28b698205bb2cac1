"""Expected histories and rosters, worked out row by row in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import Decimal, InvalidOperation
from itertools import product

from tests.helpers import norm


def rows_by(con, table: str, key: str) -> dict:
    cursor = con.sql(f"SELECT * FROM {table}")
    found = defaultdict(list)
    for row in cursor.fetchall():
        record = dict(zip(cursor.columns, row))
        found[record[key]].append(record)
    return found


def as_counter(records: list[dict]) -> Counter:
    return Counter(tuple(norm(value) for value in record.values()) for record in records)


class Lookups:
    def __init__(self, con):
        self.detectors = rows_by(con, "vds_id_all", "id")
        self.snapshots = rows_by(con, "vds_versioned", "id")
        self.districts = rows_by(con, "vds_district", "vds_id")
        self._links = rows_by(con, "vds_points_4326", "vds_id")
        self._types = rows_by(con, "vds_vdstype", "vds_id")
        self._freeways = rows_by(con, "vds_freeway", "vds_id")
        self._points = rows_by(con, "geom_points_4326", "gid")

    def combinations(self, id_, complete: bool = False, with_district: bool = True) -> list[dict]:
        """Every combination of a detector's link, type, district, freeway and point rows.

        Without a link there is one combination without anything; ``complete``
        leaves out combinations that lack a piece.
        """
        nothing = [] if complete else [{}]
        found = []
        for link in self._links.get(id_, []):
            sides = [self._types.get(id_, nothing), self._freeways.get(id_, nothing),
                     self._points.get(link["gid"], nothing)]
            if with_district:
                sides.append(self.districts.get(id_, nothing))
            for parts in product(*sides):
                merged = {}
                for part in parts:
                    merged |= part
                found.append(merged)
        return found or list(nothing)


def history(con, complete: bool = False) -> list[dict]:
    """One record per detector, year, configuration and point, with its dates in order."""
    tables, records = Lookups(con), []
    for id_, (detector,) in tables.detectors.items():
        dates = defaultdict(list)
        extra = {}
        for snapshot, found in product(tables.snapshots.get(id_, [] if complete else [{}]),
                                       tables.combinations(id_, complete)):
            day = snapshot.get("version")
            key = (day and day.year, snapshot.get("lanes"), snapshot.get("segment_length"), found.get("freeway_id"),
                   found.get("freeway_dir"), found.get("type_id"), found.get("district_id"), found.get("gid"))
            dates[key] += [day.isoformat()] if day else []
            extra[key] = found
        for key, own in dates.items():
            year, lanes, length, freeway, direction, kind, district, _ = key
            x, y = extra[key].get("x"), extra[key].get("y")
            point = None if x is None or y is None else {
                "type": "Point", "crs": {"type": "name", "properties": {"name": "EPSG:4326"}}, "coordinates": [x, y]}
            records.append({
                "id": id_, "name": detector["name"], "cal_pm": detector["cal_pm"], "abs_pm": detector["abs_pm"],
                "latitude_4269": detector["latitude"], "longitude_4269": detector["longitude"], "lanes": lanes,
                "segment_length": length, "freeway": freeway, "direction": direction, "vdstype": kind,
                "district": district, "versions": sorted(own), "year": year, "geojson": point})
    return records


def year_summary(con) -> list[dict]:
    by_year = defaultdict(lambda: defaultdict(list))
    for record in history(con):
        if record["year"] is not None:
            by_year[record["year"]][record["id"]].append(len(record["versions"]))
    return [{"year": year, "detectors": len(ids), "records": sum(map(len, ids.values())),
             "dates": sum(map(sum, ids.values())), "changed": sum(len(x) > 1 for x in ids.values())}
            for year, ids in by_year.items()]


def record_counts(con) -> list[dict]:
    dated = [r for r in history(con) if r["year"] is not None]
    return [{"documents": len({r["id"] for r in dated}), "records": len(dated),
             "years": len({(r["id"], r["year"]) for r in dated})}]


def spans(con) -> list[dict]:
    tables = Lookups(con)
    found = []
    for id_, snapshots in tables.snapshots.items():
        days = [s["version"] for s in snapshots]
        for district, times in Counter(d["district_id"] for d in tables.districts.get(id_, [])).items():
            found.append({"id": id_, "district": district, "deployed": min(days), "latest": max(days),
                          "snapshots": times * len(days)})
    return found


def newest(con) -> dict:
    found = {}
    for span in spans(con):
        found[span["district"]] = max(found.get(span["district"], span["latest"]), span["latest"])
    return found


def district_latest(con) -> list[dict]:
    return [{"district": district, "version": day} for district, day in newest(con).items()]


def first_last(con) -> list[dict]:
    snapshots, found = rows_by(con, "vds_versioned", "id"), []
    for span in spans(con):
        own = snapshots[span["id"]]
        for a, b in product([s for s in own if s["version"] == span["deployed"]],
                            [s for s in own if s["version"] == span["latest"]]):
            found.append({k: span[k] for k in ("id", "district", "deployed", "latest")} | {
                "deployed_lanes": a["lanes"], "deployed_length": a["segment_length"],
                "latest_lanes": b["lanes"], "latest_length": b["segment_length"]})
    return found


def retired(con) -> list[dict]:
    latest, known = newest(con), rows_by(con, "vds_id_all", "id")
    return [{"id": s["id"], "district": s["district"], "deployed": s["deployed"], "latest": s["latest"],
             "district_latest": latest[s["district"]], "in_entities": s["id"] in known}
            for s in spans(con) if s["latest"] < latest[s["district"]]]


def roster_summary(con) -> list[dict]:
    found = []
    for district, day in newest(con).items():
        own = [s for s in spans(con) if s["district"] == district]
        active = sum(s["latest"] == day for s in own)
        found.append({"district": district, "latest_update": day, "detectors": len(own), "active": active,
                      "retired": len(own) - active, "first_deployed": min(s["deployed"] for s in own)})
    return found


def _postmile(label: str | None):
    try:
        return None if label is None else Decimal(re.sub(r"[^0-9.^]", "", label)).quantize(Decimal("0.001"))
    except InvalidOperation:
        return None


def roster(con, legacy: bool = False) -> list[dict]:
    tables, latest, found = Lookups(con), newest(con), []
    for row in first_last(con):
        if row["latest"] != latest[row["district"]] or row["id"] not in tables.detectors:
            continue
        (v,) = tables.detectors[row["id"]]
        for x in tables.combinations(row["id"], with_district=False):
            found.append({
                "id": v["id"], "name": v["name"], "cal_pm": v["cal_pm"], "abs_pm": v["abs_pm"],
                "latitude": v["latitude"], "longitude": v["longitude"], "freeway_id": x.get("freeway_id"),
                "freeway_dir": x.get("freeway_dir"), "vdstype": x.get("type_id"), "deployed": row["deployed"],
                "latest_update": row["latest"], "deployed_lanes": row["deployed_lanes"],
                "deployed_length": row["deployed_length"],
                "latest_lanes": row["deployed_lanes" if legacy else "latest_lanes"],
                "latest_length": row["latest_length"], "district": row["district"], "gid": x.get("gid"),
                "geom": {"x": x["x"], "y": x["y"]} if "gid" in x else None, "cal_pm_numeric": _postmile(v["cal_pm"])})
    return found
