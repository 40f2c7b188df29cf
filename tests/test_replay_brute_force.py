"""Replay against a plain sequential Python replay of the same rules on the smallest tables."""

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq

from careflow.plans import replay as RP
from careflow.sources.tables import load

COLLECTED = ("Full", "Partial")


def _parse(text):
    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", t):
        d, m, y = map(int, t.split("/"))
    elif re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        y, m, d = map(int, t.split("-"))
    else:
        return None
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _missing(v):
    return v is None or v == "None"


def _utc_day(ts):
    return ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()


def _sequential(deliveries, edits):
    accepted = {"booking": lambda e: e["status"] == "Booked", "consultation": lambda e: e["status"] == "Consulted",
                "collection": lambda e: e["status"] in COLLECTED, "mvc_correction": lambda e: bool(e["corrected"])}
    required = {"booking": ["doctor_name"], "consultation": ["location"], "collection": ["mvc", "comments"],
                "mvc_correction": ["mvc"]}
    bad = {(e["batch_id"], e["stage"]) for e in edits if e["stage"] in required and accepted[e["stage"]](e)
           and any(_missing(e[f]) for f in required[e["stage"]])}
    rows = {d["id"]: dict(d) for d in deliveries}
    for e in sorted(edits, key=lambda e: (e["entered_at"], e["edit_id"])):
        if e["stage"] == "dispatch" and e["delivery_id"] is not None:
            rows.setdefault(e["delivery_id"], dict.fromkeys(deliveries[0]) | {
                "id": e["delivery_id"], "uhid": "", "title": "", "cycle": 0})
        d = rows.get(e["delivery_id"])
        if d is None or e["stage"] == "booking" or (e["batch_id"], e["stage"]) in bad:
            continue
        day = _parse(e["entered_date"]) or _utc_day(e["entered_at"])
        s, st = e["stage"], e["status"]
        new = None
        if s == "consultation" and d["booking_status"] == "Booked" and d["consultation_status"] is None \
                and st == "Consulted":
            new = {"consultation_status": "Consulted", "consultation_date": day, "location": e["location"]}
        elif s == "dispatch":
            new = {"dispatched_status": "" if st in (None, "None") else st, "dispatched_date": day,
                   "dispatched_by": "Warehouse", "transaction_type": "Dispatch"}
        elif s == "receipt" and d["received_status"] != "Received" and d["transaction_type"] == "Dispatch" \
                and st == "Received":
            new = {"received_status": "Received", "received_date": day, "received_by": e["entered_by"],
                   "received_comments": e["comments"], "transaction_type": "Receipt"}
        elif s == "collection" and d["received_status"] == "Received" and d["transaction_type"] == "Receipt" \
                and d["collection_status"] not in COLLECTED and st in COLLECTED:
            new = {"collection_status": st, "collection_date": day, "dispensed_by": e["entered_by"],
                   "mvc": e["mvc"], "collection_comments": e["comments"]}
        elif s == "transfer_out" and d["dispatched_status"] == "Dispatched" and d["location"] is not None \
                and st == "Transferred":
            new = {"transfer_status": "Transferred", "transfer_from": d["location"], "transfer_to": e["transfer_to"],
                   "transferred_by": e["entered_by"], "transfer_date": d["received_date"] or day,
                   "transfer_comments": e["comments"], "transaction_type": "Transfer Out"}
        elif s == "transfer_in" and d["dispatched_status"] == "Dispatched" and e["location"] is not None \
                and d["transfer_to"] == e["location"] and d["location"] != e["location"] and st == "Received":
            new = {"location": e["location"], "received_status": "Received", "received_date": day,
                   "received_by": e["entered_by"], "transfer_comments": e["comments"],
                   "transaction_type": "Transfer In"}
        elif s == "mvc_correction" and e["corrected"]:
            new = {"mvc": e["mvc"], "collection_date": day}
        if new is not None:
            d.update(new)
            d["modified_at"] = e["entered_at"]
    return rows


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def test_replay_matches_sequential_python(spark, sf0001, scratch_dir):
    """Some deliveries are taken out of the table, so that their dispatches insert them."""
    deliveries = pq.read_table(os.path.join(sf0001, "deliveries.parquet")).to_pylist()
    edits = {e["edit_id"]: e for e in pq.read_table(os.path.join(sf0001, "stage_edits.parquet")).to_pylist()}
    dispatched = sorted({e["delivery_id"] for e in edits.values() if e["stage"] == "dispatch" and e["delivery_id"]})
    absent = dispatched[::3]
    deliveries = [row for row in deliveries if row["id"] not in absent]
    want = _sequential(deliveries, list(edits.values()))
    d, e, r = (load(spark, sf0001, t) for t in ["deliveries", "stage_edits", "roster"])
    d = d.where(~d["id"].isin(absent))
    got = RP.replay(spark, d, e, r, scratch_dir + "/state")
    all_rows = [row.asDict() for row in got.collect()]
    rows = [row for row in all_rows if row["id"] in want]
    assert len(rows) == len(want) > len(deliveries) and len({row["id"] for row in all_rows}) == len(all_rows)
    for row in rows:
        expect = want[row["id"]]
        for c, v in row.items():
            assert _norm(v) == _norm(expect[c]), (row["id"], c, v, expect[c])
