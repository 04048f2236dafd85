"""A plain-Python model of the archive's document rules, used to check the Spark jobs row
by row. It reads each document with the ``json`` module, one at a time, and follows the
rules as written, with no attempt at speed."""

from __future__ import annotations

import json
import re
from collections import defaultdict

CLASSES = ["scout", "soldier", "pyro", "demoman", "heavyweapons", "engineer", "medic", "sniper",
           "spy"]
PREFIX = {c: ("heavy" if c == "heavyweapons" else c) for c in CLASSES}
SUFFIX = re.compile(r"(_(a|b|beta|u|r|v|rc|final|comptf|ugc)?[0-9]*[a-z]?\Z)|([0-9]+[a-z]?\Z)")
STOPWATCH = re.compile(r"\A(pl.|cp.(steel|gravelpit|dustbowl|egypt|degrootkeep|gorge|junction|"
                       r"mossrock|manor|snowplow|alloy))", re.S)


def first_fetches(rows):
    best = {}
    for i, j, t in rows:
        if i not in best or (t, j.encode()) < (best[i][1], best[i][0].encode()):
            best[i] = (j, t)
    return {i: (j, t) for i, (j, t) in best.items()}


def latest_fetches(rows):
    best = {}
    for i, j, t in rows:
        if i not in best or (t, j.encode()) > (best[i][1], best[i][0].encode()):
            best[i] = (j, t)
    return best


def is_int(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return -(1 << 63) <= v < (1 << 63)
    if isinstance(v, float):
        return v.is_integer()
    return False


def as_int(v):
    return int(v) if is_int(v) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def normalize(key):
    if key is None or not key.startswith("STEAM"):
        return key
    try:
        x = int(key[8:9].strip())
        y = int(key[10:].strip())
    except ValueError:
        return None
    return f"[U:1:{x + 2 * y}]"


def key_order(keys):
    return sorted(keys, key=lambda k: (len(k.encode()), k.encode()))


def clean_map(m):
    if m is None:
        return None
    return SUFFIX.sub("", m, count=1)


def is_stopwatch(m):
    return bool(m is not None and STOPWATCH.match(m))


def present(d, k):
    return isinstance(d, dict) and k in d and d[k] is not None


def parse(body):
    """Return (doc, reason)."""
    try:
        doc = json.loads(body)
    except ValueError:
        return None, "not_json"
    if not isinstance(doc, dict):
        return None, "not_json"
    players = doc.get("players")
    teams = doc.get("teams")
    info = doc.get("info")
    bad = any(v is not None and not isinstance(v, dict) for v in (players, teams, info))
    info_d = info if isinstance(info, dict) else {}
    teams_d = teams if isinstance(teams, dict) else {}
    length_v = info_d.get("total_length")
    if length_v is not None and not is_int(length_v):
        bad = True
    for team in ("Red", "Blue"):
        t = teams_d.get(team)
        if isinstance(t, dict) and t.get("score") is not None and not is_int(t["score"]):
            bad = True
    pl = players if isinstance(players, dict) else {}
    for val in pl.values():
        if isinstance(val, dict):
            for f in ("drops", "ubers", "heal"):
                if val.get(f) is not None and not is_int(val[f]):
                    bad = True
    if bad:
        return doc, "bad_shape"
    medics = [k for k, v in pl.items() if is_medic(v)]
    if any(k.startswith("STEAM") and normalize(k) is None for k in medics):
        return doc, "bad_steam_id"
    length = as_int(length_v)
    if any(as_int(field(pl[k], "heal")) is None or as_int(field(pl[k], "ubers")) is None
           for k in medics) or (medics and length is None):
        return doc, "missing_counter"
    ids = [normalize(k) for k in medics]
    if len(set(ids)) < len(ids):
        return doc, "duplicate_medic"
    cm = clean_map(text(info_d.get("map")))
    if cm not in (None, "") and length is None:
        return doc, "missing_length"
    return doc, None


def field(v, name):
    return v.get(name) if isinstance(v, dict) else None


def gt(a, b):
    return None if a is None else a > b


def lt(a, b):
    return None if a is None else a < b


def is_medic(v, corrected=False):
    drops, ubers = as_int(field(v, "drops")), as_int(field(v, "ubers"))
    if corrected:
        return bool((gt(drops, 0) or gt(ubers, 0)) and lt(drops, 15))
    return bool(gt(drops, 0) or (gt(ubers, 0) and lt(drops, 15)))


def carried_charge(v):
    return bool(gt(as_int(field(v, "drops")), 0) or gt(as_int(field(v, "ubers")), 0))


def to_int_text(v):
    t = text(v)
    try:
        return int(t) if t is not None else None
    except ValueError:
        return None


def winner(doc, corrected=False):
    if "rounds" in doc:
        rounds = doc.get("rounds")
    else:
        rounds = field(doc.get("info"), "rounds")
    rounds = rounds if isinstance(rounds, list) else []

    def events(i):
        if len(rounds) <= i or not isinstance(rounds[i], dict):
            return []
        ev = rounds[i].get("events")
        return [e for e in ev if isinstance(e, dict)] if isinstance(ev, list) else []

    def mx(vals):
        vals = [v for v in vals if v is not None]
        return max(vals) if vals else 0

    def mn(vals):
        vals = [v for v in vals if v is not None]
        return min(vals) if vals else 0

    e0, e1 = events(0), events(1)
    caps0 = [e for e in e0 if text(e.get("type")) == "pointcap"]
    caps1 = [e for e in e1 if text(e.get("type")) == "pointcap"
             or (text(e.get("type")) == "round_win" and text(e.get("team")) == "Blue")]
    c1 = mx(to_int_text(e.get("point")) for e in caps0)
    t1 = mx(to_int_text(e.get("time")) for e in caps0)
    c2 = mx(to_int_text(e.get("point")) for e in caps1)
    t2 = mx(to_int_text(e.get("time")) for e in caps1)
    lo = mn(to_int_text(e.get("time")) for e in e1)
    hi = mx(to_int_text(e.get("time")) for e in (e0 if corrected else e1))
    r1w = text(rounds[1].get("winner")) if len(rounds) > 1 and isinstance(rounds[1], dict) else None
    if r1w == "Blue" and c2 < c1:
        c2 += 1
    if lo > t1:
        t2 -= hi
    return "Blue" if c1 > c2 or (c1 == c2 and t1 < t2) else "Red"


def scores(doc, corrected=False):
    info = doc.get("info") if isinstance(doc.get("info"), dict) else {}
    teams = doc.get("teams") if isinstance(doc.get("teams"), dict) else {}
    ad = text(info.get("AD_scoring"))
    if is_stopwatch(text(info.get("map"))) and (ad if ad is not None else "false") != "true":
        w = winner(doc, corrected)
        red, blue = int(w == "Red"), int(w == "Blue")
    else:
        red = as_int(field(teams.get("Red"), "score")) or 0
        blue = as_int(field(teams.get("Blue"), "score")) or 0
    return red, blue, int(red > blue), int(blue > red)


def midfights(doc):
    rounds = doc.get("rounds")
    rounds = rounds if isinstance(rounds, list) else []
    caps = [text(r.get("firstcap")) if isinstance(r, dict) else None for r in rounds]
    return caps.count("Red"), caps.count("Blue")


def class_totals(doc):
    out = {c: [0, 0, 0] for c in CLASSES}
    players = doc.get("players") if isinstance(doc.get("players"), dict) else {}
    for v in players.values():
        cs = field(v, "class_stats")
        for c in cs if isinstance(cs, list) else []:
            if not isinstance(c, dict):
                continue
            t = text(c.get("type"))
            if t not in out:
                continue
            for i, (f, n) in enumerate((("kills", 3), ("deaths", 3), ("dmg", 5))):
                s = text(c.get(f))
                if s is not None and len(s) < n:
                    val = to_int_text(c.get(f))
                    if val is not None:
                        out[t][i] += val
    return out


class Archive:
    """Every derived table of one match_logs table, computed in plain Python."""

    def __init__(self, rows, latest=False):
        archived = latest_fetches(rows) if latest else first_fetches(rows)
        self.archived = archived
        self.reasons = {}
        self.docs = {}
        for i, (j, _t) in archived.items():
            doc, reason = parse(j)
            if reason is None:
                self.docs[i] = doc
            else:
                self.reasons[i] = reason

    def info(self, i):
        d = self.docs[i].get("info")
        return d if isinstance(d, dict) else {}

    def players(self, i):
        p = self.docs[i].get("players")
        return p if isinstance(p, dict) else {}

    def length(self, i):
        return as_int(self.info(i).get("total_length"))

    def log_medic_stats(self, corrected=False):
        out = []
        for i in self.docs:
            for k, v in self.players(i).items():
                if is_medic(v, corrected):
                    out.append((i, normalize(k), as_int(v.get("drops")), as_int(v.get("heal")),
                                as_int(v.get("ubers")), self.length(i)))
        return out

    def medic_stats(self):
        acc = defaultdict(lambda: [0, 0, 0, 0, 0])
        for _i, sid, drops, heals, ubers, length in self.log_medic_stats():
            a = acc[sid]
            a[0] += 1
            a[1] += heals
            a[2] += drops
            a[3] += ubers
            a[4] += length
        out = {}
        for sid, (g, h, d, u, t) in acc.items():
            out[sid] = (g, h, d, u, t, d / u if u else 0.0, d / t if t else 0.0, d / g if g else 0.0)
        return out

    def log_player_names(self):
        out = []
        for i, doc in self.docs.items():
            names = doc.get("names")
            if not isinstance(names, dict):
                continue
            length = self.length(i)
            if length is not None and not (-(1 << 31) <= length < (1 << 31)):
                length = None
            for k, v in names.items():
                out.append((i, normalize(k), text(v), length))
        return out

    def player_names(self):
        seen = set()
        acc = defaultdict(lambda: [0, 0])
        for i, sid, name, length in self.log_player_names():
            if sid is None or name is None or length is None or (i, sid, name) in seen:
                continue
            seen.add((i, sid, name))
            acc[(sid, name)][0] += 1
            acc[(sid, name)][1] += length
        return {k: tuple(v) for k, v in acc.items()}

    def user_names(self):
        best = {}
        for (sid, name), (count, _t) in self.player_names().items():
            if sid not in best or (count, name.encode()) > (best[sid][0], best[sid][1].encode()):
                best[sid] = (count, name)
        return {sid: name for sid, (_c, name) in best.items()}

    def log_map_stats(self, corrected=False):
        out = {}
        for i, doc in self.docs.items():
            red, blue, rw, bw = scores(doc, corrected)
            mr, mb = midfights(doc)
            ct = class_totals(doc)
            row = {"map": clean_map(text(self.info(i).get("map"))), "red_score": red,
                   "blue_score": blue, "red_wins": rw, "blue_wins": bw, "midfight_red": mr,
                   "midfight_blue": mb, "length": self.length(i)}
            for c in CLASSES:
                row[f"{PREFIX[c]}_kills"], row[f"{PREFIX[c]}_deaths"], row[f"{PREFIX[c]}_damage"] = ct[c]
            out[i] = row
        return out

    def map_stats(self, corrected=False):
        acc = {}
        for row in self.log_map_stats(corrected).values():
            m = row["map"]
            if m is None or m == "":
                continue
            a = acc.setdefault(m, defaultdict(int))
            a["count"] += 1
            for k, v in row.items():
                if k in ("map", "length", "midfight_red", "midfight_blue"):
                    continue
                a[k] += v
            if corrected:
                a["midfight_red"] += row["midfight_red"]
                a["midfight_blue"] += row["midfight_blue"]
            else:
                a["midfight_blue"] += row["midfight_red"]
                a["midfight_red"] += row["midfight_blue"]
            a["play_time"] += row["length"] or 0
        return acc
