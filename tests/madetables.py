"""A few made-up pings, users and a zone, written as tables of one file or of several."""

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE, MIDDLE = -58.45, -58.42
SQUARE = [[EDGE, -34.62], [-58.40, -34.62], [-58.40, -34.58], [EDGE, -34.58], [EDGE, -34.62]]


def _messages() -> pa.Table:
    """Made-up pings: every three days at 23:00, one on the zone's border, one sent twice and one from the future."""
    start = dt.datetime(2026, 8, 3, 23, tzinfo=dt.timezone.utc)
    pings = [(f"e{i}", start + dt.timedelta(days=3 * i), dt.timedelta(minutes=1), MIDDLE) for i in range(10)]
    pings += [("e1", pings[1][1], dt.timedelta(hours=1), MIDDLE), ("border", start, dt.timedelta(minutes=2), EDGE)]
    pings.append(("future", start + dt.timedelta(days=7), dt.timedelta(days=-6), MIDDLE))
    rows = [
        {
            "partition": i % 2, "offset": i, "timestamp": at + delay, "timestampType": 0, "topic": "geo-pings", "key": None,
            "value": json.dumps({"event_id": name, "user_id": "USR_00001", "timestamp": at.isoformat(), "latitude": -34.6, "longitude": lon}).encode(),
        }
        for i, (name, at, delay, lon) in enumerate(pings)
    ]
    kinds = {"partition": pa.int32(), "offset": pa.int64(), "timestamp": pa.timestamp("us", "UTC"), "timestampType": pa.int32()}
    kinds |= {"topic": pa.string(), "key": pa.binary(), "value": pa.binary()}
    return pa.Table.from_pylist(rows, pa.schema(list(kinds.items())))


def _users() -> pa.Table:
    facts = {"nombre": "Ana", "edad": 25, "rango_etario": "Joven", "genero": "F", "segmento": "Premium", "fecha_alta": dt.date(2026, 1, 1)}
    table = pa.Table.from_pylist([{"user_id": name} | facts | {"provincia": "CABA"} for name in ("USR_00001", "USR_00002")])
    return table.set_column(2, "edad", table["edad"].cast(pa.int32()))


def _zones() -> pa.Table:
    geometry = {"type": "Polygon", "coordinates": [SQUARE]}
    feature = {"type": "Feature", "properties": {"nombre": "Centro", "comuna": "1"}, "geometry": geometry}
    return pa.table({"feature_pos": pa.array([0], pa.int32()), "feature": [json.dumps(feature)]})


def write_tables(root: Path, n_files: int) -> str:
    """Write all tables below ``root``: each as one Parquet file, or as a folder of ``n_files``."""
    for name, table in (("geo_messages", _messages()), ("app_users", _users()), ("zone_features", _zones())):
        path = root / f"{name}.parquet"
        if n_files == 1:
            pq.write_table(table, path)
            continue
        path.mkdir()
        size = -(-len(table) // n_files)
        for i in range(0, len(table), size):
            pq.write_table(table.slice(i, size), path / f"part-{i}.parquet")
    return str(root)
