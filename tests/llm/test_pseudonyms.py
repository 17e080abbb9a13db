"""Pseudonyms of single values. All numbers, dates and secrets are made up for the test."""

import datetime as dt
import re

from landfall.llm import pseudonyms

KEY = "made up"


def _changed(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r.text for r in pseudonyms.pseudonymize(rows, KEY).orderBy("i").collect()]


def test_secrets_are_replaced_whole(spark):
    long, dotted = "aB3_" * 500, "eyJhbGciOi.eyJzdWIiOiIx.c2lnbmF0dXJl"
    found = _changed(spark, [f"token={long} end", f"api_key: '{dotted}'. Next", "token=short", f"secret={long}"])
    assert re.fullmatch(r"token=[0-9a-f]{2000} end", found[0])
    assert re.fullmatch(r"api_key: '[0-9a-f]{%d}'\. Next" % len(dotted), found[1])
    assert found[2] == "token=short" and found[3][7:] == found[0][6:-4]


def test_phone_numbers_stay_linked_in_every_notation(spark):
    found = _changed(spark, ["+1 212 555 0100", "+12125550100", "(212) 555-0100", "212-555-0100", "+49 30 1234 5678", "+493012345678"])
    digits = [re.sub(r"\D", "", t) for t in found]
    assert digits[0] == digits[1] != "12125550100" and digits[0][1:] == digits[2] == digits[3]
    assert digits[4] == digits[5] and digits[4].startswith("49") and found[0].startswith("+1 ") and found[2][0] == "("


def test_dates_keep_their_notation(spark):
    given = ["31/12/1984", "12/31/1984", "1/2/1984", "01/02/1984", "2.1.1984", "1984-01-02", "32/13/1984", "02/30/1984"]
    found = _changed(spark, given)
    day = [dt.datetime.strptime(t, f).date() for t, f in zip(found, ("%d/%m/%Y", "%m/%d/%Y", "%m/%d/%Y", "%m/%d/%Y", "%d.%m.%Y", "%Y-%m-%d"))]
    assert day[0] == day[1] and len(set(day[2:6])) == 1 and day[2] != dt.date(1984, 1, 2)
    assert found[2] == f"{day[2].month}/{day[2].day}/{day[2].year}" and found[3] == day[2].strftime("%m/%d/%Y")
    assert found[6:] == given[6:]


def test_only_possible_social_security_numbers_change(spark):
    wrong = ["000-00-0000", "666-12-3456", "900-12-3456", "123-00-4567", "123-45-0000"]
    right = [f"{a:03}-{g:02}-{s:04}" for a in (1, 665, 667, 899) for g in (1, 50, 99) for s in (1, 5000, 9999)]
    found = _changed(spark, wrong + right)
    assert found[:5] == wrong and len(set(found[5:])) == len(right) and not set(found[5:]) & set(right)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}", t) for t in found[5:])
