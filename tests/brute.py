"""Plain-Python replays of the history rules, run by run, used as a
brute-force check of the set-based Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq


def read(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def desc_key(values):
    """Sort key giving 'greater first, NULL lowest' under reverse=True."""
    return tuple((0, 0) if v is None else (1, v) for v in values)


def pick(rows, first_cols, all_cols):
    return max(rows, key=lambda r: desc_key([r[c] for c in first_cols] + [r[c] for c in all_cols]))


def norm(v):
    return "" if v is None else v.strip(" ").lower()


CUSTOMER_COLS = ["customer_id", "first_name", "last_name", "email", "city", "country", "customer_segment",
                 "last_updated", "ingestion_timestamp", "source_file"]
PRODUCT_COLS = ["product_id", "product_name", "category", "price", "cost", "supplier_id", "last_updated",
                "ingestion_timestamp", "source_file"]
ORDER_COLS = ["order_id", "customer_id", "order_date", "order_status", "total_amount", "payment_method",
              "created_at", "ingestion_timestamp", "source_file"]
TEXTS = ["first_name", "last_name", "email", "city", "country", "customer_segment"]


def replay_dimension(rows, key, cols, tracked, values):
    """Returns (versions, opened) where opened maps run date -> {id: key}."""
    rows = [r for r in rows if r[key] is not None and r["last_updated"] is not None]
    by_run = {}
    for r in rows:
        by_run.setdefault(r["ingestion_timestamp"].date(), []).append(r)
    versions, current, next_key, opened = [], {}, 0, {}
    for run in sorted(by_run):
        groups = {}
        for r in by_run[run]:
            groups.setdefault(r[key], []).append(r)
        opened[run] = {}
        for kid in sorted(groups):
            r = pick(groups[kid], ["ingestion_timestamp", "last_updated", "source_file"], cols)
            t = tracked(r)
            cur = current.get(kid)
            if cur is not None and cur["_t"] == t:
                continue
            if cur is not None:
                cur["effective_to_date"] = run - dt.timedelta(days=1)
                cur["is_current"] = False
            next_key += 1
            v = {"_key": next_key, key: kid, **{c: r[c] for c in values}, "_t": t,
                 "effective_from_date": r["last_updated"].date(), "effective_to_date": None, "is_current": True}
            versions.append(v)
            current[kid] = v
            opened[run][kid] = next_key
    return versions, opened


def customer_history(tables_dir):
    return replay_dimension(read(tables_dir, "customer_feed"), "customer_id", CUSTOMER_COLS,
                            lambda r: tuple(norm(r[c]) for c in TEXTS), TEXTS)


def product_history(tables_dir):
    return replay_dimension(read(tables_dir, "product_feed"), "product_id", PRODUCT_COLS,
                            lambda r: (norm(r["product_name"]), norm(r["category"]), r["price"], r["cost"],
                                       r["supplier_id"]),
                            ["product_name", "category", "price", "cost", "supplier_id"])


STATUS = {"NEW": 1, "PROCESSING": 2, "SHIPPED": 3, "DELIVERED": 4, "CANCELLED": 5, "RETURN": 6}
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)


def order_history(tables_dir):
    _, cust_opened = customer_history(tables_dir)
    orders = [r for r in read(tables_dir, "order_feed") if r["order_id"] is not None and r["created_at"] is not None
              and (r["order_status"] is None or len(r["order_status"]) <= 20)]
    customer_runs = {r["ingestion_timestamp"].date() for r in read(tables_dir, "customer_feed")}
    by_run = {}
    for r in orders:
        by_run.setdefault(r["ingestion_timestamp"].date(), []).append(r)
    runs = sorted(set(by_run) | customer_runs)
    best, current, versions, next_key, cust_key = {}, {}, [], 0, {}
    for run in runs:
        cust_key.update(cust_opened.get(run, {}))
        for r in by_run.get(run, []):
            b = best.get(r["order_id"])
            best[r["order_id"]] = r if b is None else pick([b, r], ["ingestion_timestamp", "created_at", "source_file"],
                                                           ORDER_COLS)
        for oid in sorted(best):
            r = best[oid]
            t = (r["order_date"], r["order_status"], r["total_amount"], r["payment_method"])
            cur = current.get(oid)
            if cur is not None and cur["_t"] == t:
                continue
            if cur is not None:
                cur["effective_to_timestamp"] = r["created_at"]
                cur["is_current"] = False
            next_key += 1
            v = {"order_sk": next_key, "order_id": oid, "customer_key": cust_key.get(r["customer_id"], -1),
                 "order_date": r["order_date"], "status_key": STATUS.get(r["order_status"], -1),
                 "order_status": r["order_status"], "total_amount": r["total_amount"],
                 "payment_method": r["payment_method"], "created_at": r["created_at"],
                 "effective_from_timestamp": r["created_at"], "effective_to_timestamp": OPEN_END,
                 "is_current": True, "_t": t}
            versions.append(v)
            current[oid] = v
    return versions
