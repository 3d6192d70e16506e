"""A single-machine NumPy restatement of the model jobs, used only as a test oracle.

Nodes and induced edges come from the DuckDB statements; everything after
that is plain loops and matrix products over small test tables.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd

from nodelearn.plans import sql_statements as S
from nodelearn.settings import start_weights
from tests.helpers import duck

EPS = 1e-8


def graph(data_dir: str):
    con = duck(data_dir)
    nodes = con.execute(S.ASSEMBLE_NODES_SQL).df()
    members = con.execute(S.SPLIT_MEMBERSHIP_SQL).df()
    edges = con.execute(S.INDUCED_EDGES_SQL).df()
    feats = {int(r.node_id): np.array(r.features, dtype=float) for r in nodes.itertuples()}
    labels = {int(r.node_id): np.array(r.labels, dtype=float) for r in nodes.itertuples()}
    gid = {int(r.node_id): (None if pd.isna(r.graph_id) else int(r.graph_id)) for r in nodes.itertuples()}
    split_nodes = defaultdict(list)
    for r in members.itertuples():
        split_nodes[r.split].append(int(r.node_id))
    split_edges = defaultdict(list)
    for r in edges.itertuples():
        split_edges[r.split].append((int(r.source), int(r.target)))
    return feats, labels, gid, split_nodes, split_edges


def mean_inputs(ids, edges, vec, width):
    ins = defaultdict(set)
    for s, t in edges:
        ins[t].add(s)
    out = {}
    for v in ids:
        srcs = sorted(ins.get(v, ()))
        out[v] = np.mean([vec[u] for u in srcs], axis=0) if srcs else np.zeros(width)
    return out


def design(data_dir: str, split: str = "train", undirected: bool = False):
    feats, labels, gid, split_nodes, split_edges = graph(data_dir)
    ids = sorted(split_nodes[split])
    edges = split_edges[split]
    if undirected:
        edges = list({e for s, t in edges for e in ((s, t), (t, s))})
    f = {v: np.append(feats[v], 1.0) for v in feats}
    m = mean_inputs(ids, edges, f, 51)
    x = np.array([np.concatenate([f[v], m[v]]) for v in ids])
    y = np.array([labels[v] for v in ids])
    return np.array(ids), x, y


def batches(ids: np.ndarray, batch_size: int = 512, num_buckets: int = 1) -> np.ndarray:
    bucket = np.array([int(v) % num_buckets for v in ids])
    batch = np.zeros(len(ids), dtype=np.int64)
    for b in range(num_buckets):
        sel = np.where(bucket == b)[0]
        order = sel[np.argsort(ids[sel])]
        for rank, i in enumerate(order):
            batch[i] = (rank // batch_size) * num_buckets + b
    return batch


def sigmoid(z):
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-z))


def full_batch(x, y, batch, w, steps=10, lr=0.001):
    history = []
    ids = np.unique(batch)
    for _ in range(steps):
        a = sigmoid(x @ w)
        cell = -y * np.log(a + EPS) - (1 - y) * np.log(1 - a + EPS)
        acc = ((a > 0.5) == (y == 1)).astype(float)
        history.append((np.mean([cell[batch == b].mean() for b in ids]), np.mean([acc[batch == b].mean() for b in ids])))
        d = np.where((a == 0) | (a == 1), 0.0, a - y)
        g = sum(x[batch == b].T @ d[batch == b] for b in ids) / len(ids)
        w = w - lr * g
    return history, w


def by_graph_design(data_dir: str, split: str = "train"):
    feats, labels, gid, split_nodes, split_edges = graph(data_dir)
    ids = sorted(v for v in split_nodes[split] if gid[v] is not None)
    keep = set(ids)
    edges = [(s, t) for s, t in split_edges[split] if s in keep and t in keep and gid[s] == gid[t]]
    m = mean_inputs(ids, edges, feats, 50)
    x = np.array([np.concatenate([feats[v], [1.0], m[v]]) for v in ids])
    y = np.array([labels[v] for v in ids])
    g = np.array([gid[v] for v in ids])
    return np.array(ids), g, x, y


def floored(a, y):
    with np.errstate(divide="ignore"):
        return -(y * np.maximum(np.log(a), -100) + (1 - y) * np.maximum(np.log(1 - a), -100))


def train_by_graph(g, x, y, w, epochs=10, lr=20.0):
    history = []
    k = y.shape[1]
    for _ in range(epochs):
        losses, accs = [], []
        for gg in sorted(set(g.tolist())):
            sel = g == gg
            a = sigmoid(x[sel] @ w)
            losses.append(floored(a, y[sel]).mean())
            accs.append(((a > 0.5) == (y[sel] == 1)).mean())
            d = np.where((a == 0) | (a == 1), 0.0, a - y[sel])
            w = w - lr * (x[sel].T @ d) / (sel.sum() * k)
        history.append((np.mean(losses), np.mean(accs)))
    return history, w


def w0():
    return start_weights()
