"""Hand-made lines for each load rule, including odd and broken rows.

Every record here is made up for the test.
"""

from __future__ import annotations

import json

import pytest
import rules_python as R

from flightlegs.functions.zones import known_zone_names
from flightlegs.operators.airports import classify_airport_lines
from flightlegs.operators.bookings import classify_booking_lines, facts_from_classified
from flightlegs.session import configure_session

BASE = {"timestamp": "2021-02-01T09:30:00.250Z", "event": {"DataElement": {"travelrecord": {
    "passengersList": [{"uci": "P1", "age": 35, "passengerType": "ADT"},
                       {"uci": "P2", "age": 7, "passengerType": "CHD"}],
    "productsList": [{"bookingStatus": "CONFIRMED", "flight": {
        "operatingAirline": "KL", "originAirport": "AAX", "destinationAirport": "ACX",
        "departureDate": "2021-02-28T12:00:00Z", "arrivalDate": "2021-02-28T20:00:00Z"}}]}}}}


def variant(change) -> str:
    doc = json.loads(json.dumps(BASE))
    change(doc)
    return json.dumps(doc)


def rec(doc):
    return doc["event"]["DataElement"]["travelrecord"]


def flight(doc):
    return rec(doc)["productsList"][0]["flight"]


BOOKING_CASES = {
    "base": (json.dumps(BASE), None, 2),
    "blank": ("", "Invalid json", 0),
    "truncated": (json.dumps(BASE)[:-5], "Invalid json", 0),
    "trailing text": (json.dumps(BASE) + " x", "Invalid json", 0),
    "trailing bracket": (json.dumps(BASE) + "]", "Invalid json", 0),
    "two objects": (json.dumps(BASE) + ", {}", "Invalid json", 0),
    "array": ("[]", "Invalid json", 0),
    "number": ("7", "Invalid json", 0),
    "null": ("null", "Invalid json", 0),
    "no timestamp": (variant(lambda d: d.pop("timestamp")), "Missing timestamp", 0),
    "null timestamp": (variant(lambda d: d.update(timestamp=None)), "Invalid timestamp", 0),
    "numeric timestamp": (variant(lambda d: d.update(timestamp=5)), "Invalid timestamp", 0),
    "offset timestamp": (variant(lambda d: d.update(timestamp="2021-02-01T09:30:00+01:00")), "Invalid timestamp", 0),
    "7 digits": (variant(lambda d: d.update(timestamp="2021-02-01T09:30:00.1234567Z")), "Invalid timestamp", 0),
    "30 February": (variant(lambda d: d.update(timestamp="2021-02-30T09:30:00Z")), "Invalid timestamp", 0),
    "unpadded": (variant(lambda d: d.update(timestamp="2021-2-1T9:30:0Z")), None, 2),
    "lower case t z": (variant(lambda d: d.update(timestamp="2021-02-01t09:30:00z")), None, 2),
    "empty lists": (variant(lambda d: rec(d).update(passengersList=[], productsList=[])),
                    "Missing or empty list of passengers", 0),
    "no products": (variant(lambda d: rec(d).pop("productsList")), "Missing or empty list of products", 0),
    "products not array": (variant(lambda d: rec(d).update(productsList={"a": 1})),
                           "Missing or empty list of products", 0),
    "one uci missing": (variant(lambda d: rec(d)["passengersList"][0].pop("uci")), None, 1),
    "one uci null": (variant(lambda d: rec(d)["passengersList"][0].update(uci=None)), None, 1),
    "no uci": (variant(lambda d: [p.pop("uci") for p in rec(d)["passengersList"]]), "No valid passengers", 0),
    "age out of range": (variant(lambda d: rec(d)["passengersList"][0].update(age=200)), None, 2),
    "age as string": (variant(lambda d: rec(d)["passengersList"][0].update(age="42")), None, 2),
    "age as float": (variant(lambda d: rec(d)["passengersList"][0].update(age=4.5)), None, 2),
    "age as boolean": (variant(lambda d: rec(d)["passengersList"][0].update(age=True)), None, 2),
    "type INF": (variant(lambda d: rec(d)["passengersList"][0].update(passengerType="INF")), None, 2),
    "no flight": (variant(lambda d: rec(d)["productsList"][0].pop("flight")), "No valid flights", 0),
    "null flight": (variant(lambda d: rec(d)["productsList"][0].update(flight=None)), "No valid flights", 0),
    "WaitingList": (variant(lambda d: rec(d)["productsList"][0].update(bookingStatus="WaitingList")),
                    "No valid flights", 0),
    "numeric status": (variant(lambda d: rec(d)["productsList"][0].update(bookingStatus=3)), "No valid flights", 0),
    "Confirmed": (variant(lambda d: rec(d)["productsList"][0].update(bookingStatus="Confirmed")), None, 2),
    "airline KLM": (variant(lambda d: flight(d).update(operatingAirline="KLM")), "No valid flights", 0),
    "origin AA": (variant(lambda d: flight(d).update(originAirport="AA")), None, 2),
    "no arrival": (variant(lambda d: flight(d).pop("arrivalDate")), None, 2),
    "null arrival": (variant(lambda d: flight(d).update(arrivalDate=None)), "No valid flights", 0),
    "bad arrival": (variant(lambda d: flight(d).update(arrivalDate="tomorrow")), "No valid flights", 0),
    "three legs": (variant(lambda d: rec(d).update(productsList=rec(d)["productsList"] * 3)), None, 6),
    "duplicate key": ('{"timestamp": "x", ' + json.dumps(BASE)[1:], None, 2),
    "unicode remark": (variant(lambda d: d.update(remark="café ✈ " * 500)), None, 2),
}


@pytest.mark.parametrize("policy", ["coded", "documented"])
def test_booking_rules(spark, policy):
    configure_session(spark)
    names = list(BOOKING_CASES)
    df = spark.createDataFrame([(n, BOOKING_CASES[n][0]) for n in names], "name string, line string")
    classified = classify_booking_lines(df, policy, keep=["name", "line"])
    got = {r.name: r.error for r in classified.collect()}
    facts = {}
    for r in facts_from_classified(classified, extra=["name"]).collect():
        facts[r.name] = facts.get(r.name, 0) + 1
    for name in names:
        line, error, n_facts = BOOKING_CASES[name]
        expected_error = R.classify_line(line, policy)[0]
        assert got[name] == expected_error, name
        if policy == "coded":
            assert got[name] == error, name
            assert facts.get(name, 0) == n_facts, name


def test_documented_policy_values(spark):
    configure_session(spark)
    lines = [variant(lambda d: rec(d)["passengersList"][0].update(age=200, passengerType="INF")),
             variant(lambda d: rec(d)["productsList"][0].update(bookingStatus="WaitingList"))]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = facts_from_classified(classify_booking_lines(df, "documented", keep=["line"])).collect()
    p1 = [r for r in rows if r.uci == "P1" and r.booking_status == "CONFIRMED"]
    assert p1 and p1[0].age is None and p1[0].passenger_type is None
    assert {r.booking_status for r in rows} == {"CONFIRMED", "WAITING_LIST"}


BASE_AIRPORTS = [
    '1,"Alpha Field","Alpha","Netherlands","AAX","XAAX",52.25,4.75,-10,1,"E","Europe/Amsterdam","airport","OurAirports"',
    '2,"Gamma, ""North""","Gamma","India","ACX","XACX",28.5,77.125,780,5.5,"N","Asia/Kolkata","airport","OurAirports"',
    '3,"Strip","Delta","Brazil",\\N,\\N,-10.5,-50.25,900,\\N,\\N,\\N,"airport","User"',
]
AIRPORT_CASES = [
    "", "1", "1,\"A\"", "1,\"A\",\"B\"", BASE_AIRPORTS[0] + ",x",
    "Airport ID,Name,City,Country,IATA,ICAO,Latitude,Longitude,Altitude,Timezone,DST,Tz,Type,Source",
    BASE_AIRPORTS[0].replace('"Alpha",', '"",'), BASE_AIRPORTS[0].replace('"Alpha",', '\\N,'),
    BASE_AIRPORTS[0].replace("52.25", "90"), BASE_AIRPORTS[0].replace("52.25", "90.0001"),
    BASE_AIRPORTS[0].replace("52.25", "NaN"), BASE_AIRPORTS[0].replace("4.75", "-180.5"),
    BASE_AIRPORTS[0].replace("52.25", "52.3086013794"), BASE_AIRPORTS[0].replace("52.25", "48.2027517985"),
    BASE_AIRPORTS[0].replace(",-10,", ",29528,"), BASE_AIRPORTS[0].replace(",-10,", ",29529,"),
    BASE_AIRPORTS[0].replace(",1,\"E\"", ",27,\"X\""), BASE_AIRPORTS[0].replace('"Europe/Amsterdam"', '"Mars/Base"'),
    BASE_AIRPORTS[0].replace('"Europe/Amsterdam"', '"+01:00"'), BASE_AIRPORTS[0].replace('"E"', '"e"'),
    BASE_AIRPORTS[0].replace('"airport"', '"Station"'), BASE_AIRPORTS[0].replace('"airport"', '"heliport"'),
    BASE_AIRPORTS[0].replace('"OurAirports"', '"web"'), BASE_AIRPORTS[0].replace("1,", "abc,", 1),
    BASE_AIRPORTS[0].replace('"AAX"', '"aa"'), BASE_AIRPORTS[0].replace('"XAAX"', '"ABC"'),
] + BASE_AIRPORTS


def test_airport_rules(spark):
    configure_session(spark)
    zones = known_zone_names(spark)
    df = spark.createDataFrame([(i, x) for i, x in enumerate(AIRPORT_CASES)], "i int, line string")
    for r in classify_airport_lines(df, zones).orderBy("i").collect():
        err, row = R.classify_airport_line(r.line, set(zones))
        assert r.error == err, r.line
        if row:
            assert (r.airport_id, r.name, r.city, r.iata, r.icao, float(r.latitude), r.dst,
                    r.timezone_string, r.type) == (row[0], row[1], row[2], row[4], row[5], row[6], row[10],
                                                    row[11], row[12]), r.line
    by_line = {r.line: r for r in classify_airport_lines(df, zones).collect()}
    assert str(by_line[AIRPORT_CASES[12]].latitude) == "52.308601379"
    assert str(by_line[AIRPORT_CASES[13]].latitude) == "48.202751799"
    assert by_line[BASE_AIRPORTS[1]].name == 'Gamma, "North"'
    assert by_line[BASE_AIRPORTS[2]].iata is None and by_line[BASE_AIRPORTS[2]].name == "Strip"
