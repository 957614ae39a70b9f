"""Plain-Python statement of the load rules, used only as a test oracle.

It reads one line at a time with the standard library, so it shares no code
with the Spark expressions it checks.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import json
import math
import re
import zoneinfo

TS_RE = re.compile(r"^\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?Z$", re.IGNORECASE)
STATUSES = {"confirmed", "cancelled", "waiting_list", "on_request", "seat_available", "unaccepted"}
SPELLINGS = {"waitinglist": "WAITING_LIST", "onrequest": "ON_REQUEST", "seatavailable": "SEAT_AVAILABLE"}
_MISSING = object()


def _reject_constant(_):
    raise ValueError("not JSON")


def parse_ts(value):
    if not isinstance(value, str) or not TS_RE.match(value):
        return None
    text = value.upper()
    fmt = "%Y-%m-%dT%H:%M:%S.%fZ" if "." in text else "%Y-%m-%dT%H:%M:%SZ"
    try:
        return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def _int_age(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str):
        s = v.strip()
        if re.fullmatch(r"[+-]?\d+", s):
            n = int(s)
            return n if -(2**63) <= n < 2**63 else None
    return None


def classify_line(line: str, policy: str = "coded"):
    """``(error, event_time, passengers, legs)`` for one line."""
    try:
        doc = json.loads(line, parse_constant=_reject_constant)
    except Exception:
        return "Invalid json", None, None, None
    if not isinstance(doc, dict):
        return "Invalid json", None, None, None
    if "timestamp" not in doc:
        return "Missing timestamp", None, None, None
    ts = parse_ts(doc["timestamp"])
    if ts is None:
        return "Invalid timestamp", None, None, None
    rec = doc
    for k in ("event", "DataElement", "travelrecord"):
        rec = rec.get(k) if isinstance(rec, dict) else None
    rec = rec if isinstance(rec, dict) else {}
    pl, prod = rec.get("passengersList"), rec.get("productsList")
    if not isinstance(pl, list) or not pl:
        return "Missing or empty list of passengers", None, None, None
    if not isinstance(prod, list) or not prod:
        return "Missing or empty list of products", None, None, None
    passengers = []
    for p in pl:
        if not isinstance(p, dict) or not isinstance(p.get("uci"), str):
            continue
        age = _int_age(p.get("age"))
        ptype = p.get("passengerType") if isinstance(p.get("passengerType"), str) else None
        if policy == "documented":
            age = age if age is not None and 0 <= age <= 150 else None
            ptype = ptype if ptype is not None and ptype.lower() in ("adt", "chd") else None
        passengers.append((p["uci"], age, ptype))
    legs = []
    for x in prod:
        if not isinstance(x, dict) or not isinstance(x.get("flight"), dict):
            continue
        f = x["flight"]
        st = x.get("bookingStatus")
        allowed = STATUSES | (set(SPELLINGS) if policy == "documented" else set())
        if not isinstance(st, str) or st.lower() not in allowed:
            continue
        al = f.get("operatingAirline")
        if not isinstance(al, str) or len(al) != 2:
            continue
        times = []
        ok = True
        for k in ("departureDate", "arrivalDate"):
            v = f.get(k, _MISSING)
            if v is _MISSING:
                times.append(None)
            else:
                t = parse_ts(v)
                if t is None:
                    ok = False
                times.append(t)
        if not ok:
            continue
        codes = []
        for k in ("originAirport", "destinationAirport"):
            v = f.get(k)
            codes.append(v if isinstance(v, str) and len(v) == 3 else None)
        if policy == "documented":
            st = SPELLINGS.get(st.lower(), st.upper())
        legs.append((st, al, codes[0], codes[1], times[0], times[1]))
    if not passengers:
        return "No valid passengers", None, None, None
    if not legs:
        return "No valid flights", None, None, None
    return None, ts, passengers, legs


def facts_of_line(line: str, policy: str = "coded"):
    err, ts, ps, ls = classify_line(line, policy)
    if err:
        return []
    return [(ts, *p, *l) for p in ps for l in ls]


# ---- airports -----------------------------------------------------------------

def _num(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def classify_airport_line(line: str, zones: set[str]):
    """``(error, row)`` for one airport CSV line."""
    rows = list(csv.reader([line]))
    if not rows or len(rows[0]) == 0:
        return "Invalid csv", None
    f = rows[0]
    if len(f) > 14:
        return "Invalid csv", None
    if len(f) == 1:
        return "name is not a string", None
    if len(f) == 2:
        return "city is not a string", None
    f = f + [None] * (14 - len(f))
    lat, lon, alt = _num(f[6]), _num(f[7]), _num(f[8])
    if lat is None or math.isnan(lat) or not -90 <= lat <= 90:
        return "Invalid latitude", None
    if lon is None or math.isnan(lon) or not -180 <= lon <= 180:
        return "Invalid longitude", None
    if alt is None or math.isnan(alt) or not -1641 <= alt <= 29528:
        return "Invalid altitude", None
    if f[12] is None or f[12].lower() not in ("airport", "station", "port", "unknown"):
        return "Invalid type", None
    if f[13] is None or f[13].lower() not in ("ourairports", "legacy", "user"):
        return "Invalid source", None
    try:
        aid = int(f[0])
    except (TypeError, ValueError):
        return "Invalid airport_id", None
    tzh = _num(f[9])
    tzh = tzh if tzh is not None and not math.isnan(tzh) and -26 <= tzh <= 26 else None
    dst = f[10].upper() if isinstance(f[10], str) and f[10].upper() in list("EASOZNU") else None
    zone = f[11] if f[11] in zones else None
    return None, (aid, f[1], f[2], f[3],
                  f[4] if f[4] is not None and len(f[4]) == 3 else None,
                  f[5] if f[5] is not None and len(f[5]) == 4 else None,
                  round9(lat), round9(lon), round9(alt),
                  round9(tzh) if tzh is not None else None,
                  dst, zone, f[12].lower(), f[13].lower())


def round9(value):
    """Half-even rounding of a float's exact value to 9 decimals, as a float."""
    return float(decimal.Decimal(value).quantize(decimal.Decimal("1e-9"), rounding=decimal.ROUND_HALF_EVEN))


def iana_zones() -> set[str]:
    return set(zoneinfo.available_timezones())


# ---- quality counts -------------------------------------------------------------

def booking_quality(lines) -> dict[tuple[str, str], int]:
    """Counts of dropped elements and doubtful fields over accepted lines."""
    out: dict[tuple[str, str], int] = {}

    def add(k, n=1):
        out[k] = out.get(k, 0) + n

    for line in lines:
        err, _, _, _ = classify_line(line)
        if err:
            continue
        doc = json.loads(line)
        rec = doc["event"]["DataElement"]["travelrecord"]
        for p in rec["passengersList"]:
            if not isinstance(p, dict) or not isinstance(p.get("uci"), str):
                add(("passenger", "dropped"))
                continue
            age = p.get("age")
            if age is None:
                add(("age", "missing"))
            elif _int_age(age) is None:
                add(("age", "invalid"))
            elif not 0 <= _int_age(age) <= 150:
                add(("age", "out_of_range"))
            pt = p.get("passengerType")
            if pt is None:
                add(("passenger_type", "missing"))
            elif isinstance(pt, str) and pt.lower() not in ("adt", "chd"):
                add(("passenger_type", "unknown"))
        for x in rec["productsList"]:
            ok = facts_of_line(json.dumps({"timestamp": "2020-01-01T00:00:00Z", "event": {"DataElement": {
                "travelrecord": {"passengersList": [{"uci": "u"}], "productsList": [x]}}}}))
            if not ok:
                add(("leg", "dropped"))
                continue
            f = x["flight"]
            for key, field in (("originAirport", "origin_airport"), ("destinationAirport", "destination_airport")):
                v = f.get(key)
                if v is None:
                    add((field, "missing"))
                elif not (isinstance(v, str) and len(v) == 3):
                    add((field, "invalid"))
            for key, field in (("departureDate", "departure_date"), ("arrivalDate", "arrival_date")):
                if key not in f:
                    add((field, "missing"))
    return out
