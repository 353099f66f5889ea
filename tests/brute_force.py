"""Plain-Python restatement of the payload rules, used to check the Spark jobs.

Slow and single-threaded on purpose: it follows the rules literally, one
payload at a time, with the standard ``json`` module.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

WS = "[ \t\n\x0b\f\r]"
INT_RE = re.compile(rf"{WS}*([+-]?\d+)(\.\d*)?{WS}*")
FRAC_RE = re.compile(rf"{WS}*[+-]?\.\d+{WS}*")
AMOUNT_RE = re.compile(rf"{WS}*([+-]?(\d+(\.\d*)?|\.\d+)){WS}*")
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
EPOCH = dt.datetime(1970, 1, 1)


def _reject_constant(name):
    raise ValueError(name)


def events_of(value):
    """List of event dicts, or None when the payload is unreadable."""
    if value is None:
        return None
    text = value[1:] if value.startswith("\ufeff") else value
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    if isinstance(doc, dict):
        return [doc]
    if isinstance(doc, list) and all(isinstance(e, dict) for e in doc):
        return doc
    return None


def leaf(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def props(event):
    p = event.get("properties")
    return p if isinstance(p, dict) else {}


def array(v):
    return v if isinstance(v, list) else None


def integral(text, limit):
    if text is None:
        return None
    if FRAC_RE.fullmatch(text):
        return 0
    m = INT_RE.fullmatch(text)
    if not m:
        return None
    n = int(m.group(1))
    return n if -limit - 1 <= n <= limit else None


def int_rule(t):
    return integral(t, INT_MAX)


def long_rule(t):
    return integral(t, LONG_MAX)


def amount_rule(t):
    if t is None:
        return None
    m = AMOUNT_RE.fullmatch(t)
    if not m:
        return None
    try:
        d = Decimal(m.group(1)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 16 else None


def strict_bool(t):
    return {"true": True, "false": False}.get(t)


def time_rule(t):
    ms = long_rule(t)
    if ms is None:
        return None
    s = abs(ms) // 1000 * (1 if ms >= 0 else -1)
    if not (-62135596800 <= s <= 253402300799):
        return None
    return EPOCH + dt.timedelta(seconds=s)


def element(arr, i):
    e = arr[i]
    return e if isinstance(e, dict) else {}


def model(rows):
    """rows: iterable of (message_id, value). Returns dict of tables as lists of tuples."""
    out = defaultdict(list)
    for mid, value in rows:
        evs = events_of(value)
        if evs is None:
            out["rejected"].append(mid)
            continue
        msg_scans, msg_lines = [], []
        for pos, ev in enumerate(evs):
            p = props(ev)
            cart = array(p.get("shoppingCartEvents"))
            fr = p.get("finalReceipt") if isinstance(p.get("finalReceipt"), dict) else {}
            ents = array(fr.get("entities"))
            out["events"].append((mid, pos, leaf(p.get("trackingType")), leaf(p.get("storeId")),
                                  leaf(p.get("userId")), leaf(p.get("timestamp")),
                                  None if cart is None else len(cart),
                                  None if ents is None else len(ents)))
            store = leaf(p.get("storeId"))
            out["event_rows"].append((mid, pos, p))
            if leaf(p.get("trackingType")) == "FinalReceipt":
                amounts = [amount_rule(leaf(element(ents, i).get("amount")))
                           for i in range(len(ents or []))]
                valid = [a for a in amounts if a is not None]
                out["headers"].append((
                    mid, pos, int_rule(store), leaf(p.get("userId")),
                    time_rule(leaf(p.get("timestamp"))),
                    time_rule(leaf(p.get("shoppingTripStartedTimestamp"))),
                    time_rule(leaf(p.get("shoppingTripEndedTimestamp"))),
                    amount_rule(leaf(fr.get("totalAmount"))),
                    amount_rule(leaf(fr.get("totalDiscount"))),
                    sum(valid, Decimal(0)) if valid else None,
                    len(ents or []), len(cart or [])))
            for i in range(len(cart or [])):
                c = element(cart, i)
                out["cart_raw"].append((mid, pos, store, leaf(c.get("timestamp")), leaf(c.get("ean")),
                                        leaf(c.get("productName")), leaf(c.get("added")),
                                        leaf(c.get("productId")), leaf(c.get("productScanned"))))
                ean_src = leaf(c.get("ean"))
                if ean_src is None:
                    ean_src = leaf(c.get("productId"))
                added_src = leaf(c.get("added"))
                if added_src is None:
                    added_src = leaf(c.get("productScanned"))
                s = (mid, pos, int_rule(store), strict_bool(added_src), long_rule(ean_src),
                     leaf(c.get("productName")), time_rule(leaf(c.get("timestamp"))))
                out["scans"].append(s)
                msg_scans.append(s)
            for i in range(len(ents or [])):
                e = element(ents, i)
                ln = (mid, pos, int_rule(store), amount_rule(leaf(e.get("amount"))),
                      long_rule(leaf(e.get("ean"))), int_rule(leaf(e.get("quantity"))))
                out["lines"].append(ln)
                msg_lines.append(ln)
        for s in msg_scans:
            partners = [ln for ln in msg_lines if s[4] is not None and ln[4] == s[4]]
            for ln in partners or [None]:
                out["joined"].append(_joined_row(mid, s, ln))
        for ln in msg_lines:
            if ln[4] is None or not any(s[4] == ln[4] for s in msg_scans):
                out["joined"].append(_joined_row(mid, None, ln))
        for ln in msg_lines:
            times = [s[6] for s in msg_scans if s[1] == ln[1] and ln[4] is not None
                     and s[4] == ln[4] and s[3] is True and s[6] is not None]
            out["lines_hour"].append(ln + (min(times).hour if times else None,))
    return out


def _joined_row(mid, s, ln):
    s = s or (None,) * 7
    ln = ln or (None,) * 6
    ean = s[4] if s[4] is not None else ln[4]
    return (mid, ean, s[2], s[3], s[5], s[6], ln[3], ln[5], ln[2], ln[1])


def group_sum(rows, key, value):
    sums, seen = {}, Counter()
    for r in rows:
        k = key(r)
        seen[k] += 1
        v = value(r)
        if v is not None:
            sums[k] = sums.get(k, Decimal(0)) + v
    return {k: sums.get(k) for k in seen}
