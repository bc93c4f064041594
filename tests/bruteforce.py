"""A slow, obviously-correct model of the pipeline in pandas and numpy, used as the test oracle.

It decodes every message with Python's ``json`` module, parses times with
``datetime``, and tests every point against every zone part with no index, so
it shares no code and no shortcuts with the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

PAYLOAD = ["event_id", "user_id", "timestamp", "latitude", "longitude", "device_type", "app_version"]
BRONZE = PAYLOAD + ["kafka_timestamp", "event_ts", "year", "month", "day", "hour"]
USER_COLS = ["user_id", "nombre", "edad", "rango_etario", "genero", "segmento", "fecha_alta", "provincia"]
SILVER = (
    ["user_id"]
    + [c for c in BRONZE if c != "user_id"]
    + ["fecha", "hora_del_dia", "dia_semana"]
    + USER_COLS[1:]
    + ["barrio", "comuna"]
)
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$")
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _decode(value):
    empty = {k: None for k in PAYLOAD}
    if value is None:
        return empty
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for k in PAYLOAD:
        v = obj.get(k)
        if k in ("latitude", "longitude"):
            out[k] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        else:
            out[k] = v if isinstance(v, str) else (None if v is None else json.dumps(v))
    return out


def parse_ts(text):
    if text is None or not ISO.match(text):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc)


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def bronze(data_dir: str, keep_offsets: bool = False) -> pd.DataFrame:
    msgs = load(data_dir, "geo_messages")
    decoded = [_decode(v) for v in msgs["value"]]
    rows = pd.DataFrame(decoded, columns=PAYLOAD)
    # Keep None and NaN apart: a NaN coordinate is present, a missing one is not.
    for c in ("latitude", "longitude"):
        rows[c] = pd.Series([d[c] for d in decoded], dtype=object)
    rows["kafka_timestamp"] = pd.to_datetime(msgs["timestamp"], utc=True).values
    rows["event_ts"] = [parse_ts(t) for t in rows["timestamp"]]
    ts = pd.to_datetime(rows["event_ts"], utc=True)
    rows["year"] = ts.dt.year.astype("Int64")
    rows["month"] = ts.dt.month.astype("Int64")
    rows["day"] = ts.dt.day.astype("Int64")
    rows["hour"] = ts.dt.hour.astype("Int64")
    rows["event_ts"] = ts
    rows["kafka_timestamp"] = pd.to_datetime(rows["kafka_timestamp"], utc=True)
    if keep_offsets:
        rows.insert(0, "offset", msgs["offset"].values)
        rows.insert(0, "partition", msgs["partition"].values)
    return rows


def status(b: pd.DataFrame) -> pd.Series:
    present = [b[c].map(lambda v: v is not None) for c in ("event_id", "user_id", "timestamp", "latitude", "longitude")]
    required = pd.concat(present, axis=1).all(axis=1)
    lat = pd.to_numeric(b["latitude"], errors="coerce")
    lon = pd.to_numeric(b["longitude"], errors="coerce")
    inside = lat.between(-34.70, -34.53) & lon.between(-58.53, -58.35)
    return pd.Series(np.where(~required, "invalid", np.where(~inside, "outside", "inside")), index=b.index)


def dedup(valid: pd.DataFrame) -> pd.DataFrame:
    order = ["event_id", "kafka_timestamp"] + [c for c in BRONZE if c not in ("event_id", "kafka_timestamp")]
    s = valid.sort_values(order, na_position="first", kind="mergesort")
    return s.drop_duplicates("event_id", keep="first")


def zone_table(data_dir: str) -> pd.DataFrame:
    feats = load(data_dir, "zone_features").sort_values("feature_pos")
    return zone_table_from_features([json.loads(t) for t in feats["feature"]], list(feats["feature_pos"]))


def zone_table_from_features(features, positions=None) -> pd.DataFrame:
    positions = positions if positions is not None else range(len(features))
    out = []
    for pos, f in zip(positions, features):
        props = f.get("properties") or {}
        comuna = props.get("comuna")
        comuna = None if comuna is None else (comuna if isinstance(comuna, str) else json.dumps(comuna))
        geom = f.get("geometry")
        parts = []
        if geom is not None:
            parts = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
        out.append({"zone_order": int(pos), "nombre": props.get("nombre"), "comuna": comuna, "parts": parts,
                    "geometry_type": None if geom is None else geom["type"], "properties": props})
    return pd.DataFrame(out)


def _part_edges(rings):
    e = []
    for ring in rings:
        n = len(ring)
        for i in range(n):
            a, b = ring[i], ring[(i + 1) % n]
            e.append((a[0], a[1], b[0], b[1]))
    return np.array(e, dtype=float).reshape(-1, 4)


def point_zone_flags(x: np.ndarray, y: np.ndarray, zones: pd.DataFrame):
    """Per zone (in order): boolean arrays of strict containment and of lying on the boundary."""
    contain, touch = [], []
    for parts in zones["parts"]:
        c = np.zeros(len(x), dtype=bool)
        t = np.zeros(len(x), dtype=bool)
        for rings in parts:
            e = _part_edges(rings)
            x1, y1, x2, y2 = (e[:, i][None, :] for i in range(4))
            X, Y = x[:, None], y[:, None]
            cross = (x2 - x1) * (Y - y1) - (X - x1) * (y2 - y1)
            straddle = (y1 > Y) != (y2 > Y)
            crossing = straddle & ((cross > 0) == (y2 > y1))
            onedge = (cross == 0) & (X >= np.minimum(x1, x2)) & (X <= np.maximum(x1, x2)) & (Y >= np.minimum(y1, y2)) & (Y <= np.maximum(y1, y2))
            on = onedge.any(axis=1)
            inside = (crossing.sum(axis=1) % 2 == 1) & ~on
            c |= inside
            t |= on
        contain.append(c)
        touch.append(t)
    return contain, touch


def locate(df: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
    df = df.assign(latitude=pd.to_numeric(df["latitude"]), longitude=pd.to_numeric(df["longitude"]))
    x = df["longitude"].to_numpy(dtype=float)
    y = df["latitude"].to_numpy(dtype=float)
    contain, _ = point_zone_flags(x, y, zones)
    order = np.full(len(df), -1)
    for i in range(len(zones) - 1, -1, -1):
        order = np.where(contain[i], i, order)
    out = df.copy()
    names = zones["nombre"].to_numpy(dtype=object)
    comunas = zones["comuna"].to_numpy(dtype=object)
    out["zone_order"] = [zones["zone_order"].iloc[i] if i >= 0 else None for i in order]
    out["barrio"] = [names[i] if i >= 0 else None for i in order]
    out["comuna"] = [comunas[i] if i >= 0 else None for i in order]
    return out


def silver(data_dir: str) -> pd.DataFrame:
    b = bronze(data_dir)
    kept = dedup(b[status(b) == "inside"])
    ts = kept["event_ts"]
    kept = kept.assign(
        fecha=ts.dt.date,
        hora_del_dia=ts.dt.hour.astype("Int64"),
        dia_semana=[None if pd.isna(t) else WEEKDAYS[t.weekday()] for t in ts],
    )
    kept = locate(kept, zone_table(data_dir)).drop(columns=["zone_order"])
    users = load(data_dir, "app_users")[USER_COLS]
    joined = kept.merge(users, on="user_id", how="left")
    for c in ("nombre", "rango_etario", "genero", "segmento", "fecha_alta", "provincia"):
        joined[c] = joined[c].astype(object).where(joined[c].notna(), None)
    return joined[SILVER]
