"""A small stacked LSTM regressor in NumPy (Hochreiter and Schmidhuber,
1997) trained with Adam (Kingma and Ba, 2015) on mean squared error.

Inputs are windows ``(batch, steps, features)``; the last hidden state of
the top layer, optionally joined with a learned embedding of an integer id,
feeds a dense output layer. Training stops after ``patience`` epochs without
a lower validation loss and restores the best weights; the learning rate is
halved after ``lr_patience`` such epochs, down to ``min_lr``. Everything is
seeded, so a fit is reproducible.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np


@dataclass
class Config:
    n_features: int
    n_outputs: int
    units: tuple = (16, 8)
    embed_vocab: int = 0
    embed_dim: int = 8
    epochs: int = 5
    batch: int = 32
    lr: float = 1e-3
    patience: int = 10
    lr_patience: int = 5
    min_lr: float = 1e-6
    seed: int = 0


def init_params(cfg: Config) -> dict:
    rng = np.random.default_rng(cfg.seed)
    params = {}
    width = cfg.n_features
    for k, h in enumerate(cfg.units):
        scale = 1.0 / np.sqrt(width + h)
        params[f"W{k}"] = rng.normal(scale=scale, size=(width, 4 * h))
        params[f"U{k}"] = rng.normal(scale=scale, size=(h, 4 * h))
        b = np.zeros(4 * h)
        b[h:2 * h] = 1.0  # forget-gate bias
        params[f"b{k}"] = b
        width = h
    if cfg.embed_vocab:
        params["E"] = rng.normal(scale=0.05, size=(cfg.embed_vocab, cfg.embed_dim))
        width += cfg.embed_dim
    params["Wo"] = rng.normal(scale=1.0 / np.sqrt(width), size=(width, cfg.n_outputs))
    params["bo"] = np.zeros(cfg.n_outputs)
    return params


def single_precision(params: dict) -> dict:
    """The weights as 32-bit numbers, in which networks train."""
    return {k: v.astype(np.float32) for k, v in params.items()}


def batch_size(samples: int, steps: int = 256, least: int = 32) -> int:
    """Mini-batch size that gives an epoch at most ``steps`` steps."""
    return max(least, -(-samples // steps))


def _forward(params, cfg, x, ids=None):
    """Outputs of windows ``x`` and what the gradients need of each layer.

    Arrays are laid out as (step, feature, window), so each gate is one piece
    of memory. One ``tanh`` serves all four gates, as
    ``sigmoid(z) = (1 + tanh(z / 2)) / 2``.
    """
    layers, seq = [], np.ascontiguousarray(x.transpose(1, 2, 0))
    steps, _, n = seq.shape
    for k, h in enumerate(cfg.units):
        half = np.ones((4 * h, 1), seq.dtype)
        half[:3 * h] = 0.5
        gates = np.matmul(params[f"W{k}"].T * half, seq)
        gates += params[f"b{k}"][:, None] * half
        recurrent = params[f"U{k}"].T * half
        cell, squashed, hidden = (np.empty((steps, h, n), seq.dtype) for _ in range(3))
        for t in range(steps):
            z = gates[t]
            if t:
                z += recurrent @ hidden[t - 1]
            np.tanh(z, out=z)
            open_ = z[:3 * h]
            open_ += 1
            open_ *= 0.5
            np.multiply(z[:h], z[3 * h:], out=cell[t])
            if t:
                cell[t] += z[h:2 * h] * cell[t - 1]
            np.tanh(cell[t], out=squashed[t])
            np.multiply(z[2 * h:3 * h], squashed[t], out=hidden[t])
        layers.append((seq, gates, cell, squashed, hidden))
        seq = hidden
    top = seq[-1].T
    if cfg.embed_vocab:
        top = np.concatenate([top, params["E"][ids]], axis=1)
    return top @ params["Wo"] + params["bo"], (layers, top)


def predict(params, cfg, x, ids=None, batch=4096):
    out = [
        _forward(params, cfg, x[i:i + batch], None if ids is None else ids[i:i + batch])[0]
        for i in range(0, len(x), batch)]
    return np.concatenate(out) if out else np.zeros((0, cfg.n_outputs))


def _grads(params, cfg, x, y, ids=None):
    """Loss of a mini-batch and its gradient by weight."""
    predicted, (layers, top) = _forward(params, cfg, x, ids)
    d = (predicted - y) * (2.0 / y.size)
    grads = {"Wo": top.T @ d, "bo": d.sum(axis=0)}
    last = d @ params["Wo"].T
    if cfg.embed_vocab:
        grads["E"] = np.zeros_like(params["E"])
        np.add.at(grads["E"], ids, last[:, cfg.units[-1]:])
    # The gradient of each hidden state from above: only the top layer's last state has an output.
    above = np.zeros_like(layers[-1][4])
    above[-1] = last[:, :cfg.units[-1]].T
    for k in reversed(range(len(cfg.units))):
        h, (seq, gates, cell, squashed, hidden) = cfg.units[k], layers[k]
        i, f, o, g = (gates[:, j * h:(j + 1) * h] for j in range(4))
        # Each gate's slope, times what it is multiplied with: from the gradient of the cell, or of the output for o.
        flow = gates - gates * gates
        flow[:, 3 * h:] = 1 - g * g
        flow[:, :h] *= g
        flow[0, h:2 * h] = 0
        flow[1:, h:2 * h] *= cell[:-1]
        flow[:, 2 * h:3 * h] *= squashed
        flow[:, 3 * h:] *= i
        to_cell, recurrent = o * (1 - squashed * squashed), params[f"U{k}"]
        dcell = np.zeros_like(cell[0])
        for t in reversed(range(len(seq))):
            dhidden = above[t]
            if t + 1 < len(seq):
                dhidden += recurrent @ flow[t + 1]
                dcell *= f[t + 1]
            dcell += dhidden * to_cell[t]
            by_gate = flow[t].reshape(4, h, -1)
            by_gate[:2] *= dcell
            by_gate[2] *= dhidden
            by_gate[3] *= dcell
        grads[f"W{k}"] = np.matmul(seq, flow.transpose(0, 2, 1)).sum(axis=0)
        grads[f"U{k}"] = np.matmul(hidden[:-1], flow[1:].transpose(0, 2, 1)).sum(axis=0)
        grads[f"b{k}"] = flow.sum(axis=(0, 2))
        if k:
            above = np.matmul(params[f"W{k}"], flow)
    return float(np.mean((predicted - y) ** 2)), grads


def loss(params, cfg, x, y, ids=None) -> float:
    if len(x) == 0:
        return float("nan")
    return float(np.mean((predict(params, cfg, x, ids) - y) ** 2))


class Adam:
    def __init__(self, params, lr):
        self.lr, self.t = lr, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, params, grads, b1=0.9, b2=0.999, eps=1e-7):
        self.t += 1
        for k, g in grads.items():
            self.m[k] = b1 * self.m[k] + (1 - b1) * g
            self.v[k] = b2 * self.v[k] + (1 - b2) * g * g
            rate = self.lr / (1 - b1 ** self.t)
            params[k] = params[k] - rate * self.m[k] / (np.sqrt(self.v[k] / (1 - b2 ** self.t)) + eps)


def run_epoch(params, cfg, opt, x, y, ids=None, rng=None) -> float:
    """One pass over (x, y) in shuffled mini-batches; returns the mean batch loss."""
    order = rng.permutation(len(x)) if rng is not None else np.arange(len(x))
    losses = []
    for start in range(0, len(x), cfg.batch):
        idx = order[start:start + cfg.batch]
        batch_loss, grads = _grads(params, cfg, x[idx], y[idx], None if ids is None else ids[idx])
        opt.step(params, grads)
        losses.append(batch_loss)
    return float(np.mean(losses)) if losses else float("nan")


def fit(cfg: Config, x, y, x_val, y_val, ids=None, ids_val=None):
    """Fit with early stopping on validation loss; returns (params, history).

    ``history`` holds one dict per epoch: epoch, loss, val_loss, val_mae, lr.
    Without validation windows the training loss stands in.
    """
    params = single_precision(init_params(cfg))
    x, y, x_val, y_val = (np.asarray(a, np.float32) for a in (x, y, x_val, y_val))
    opt = Adam(params, cfg.lr)
    rng = np.random.default_rng(cfg.seed + 1)
    best, best_params, wait, lr_wait, history = np.inf, None, 0, 0, []
    for epoch in range(1, cfg.epochs + 1):
        train_loss = run_epoch(params, cfg, opt, x, y, ids, rng)
        if len(x_val):
            pv = predict(params, cfg, x_val, ids_val)
            val_loss = float(np.mean((pv - y_val) ** 2))
            val_mae = float(np.mean(np.abs(pv - y_val)))
        else:
            val_loss, val_mae = train_loss, float("nan")
        history.append({"epoch": epoch, "loss": train_loss, "val_loss": val_loss,
                        "val_mae": val_mae, "lr": opt.lr})
        if val_loss < best:
            best, best_params, wait, lr_wait = val_loss, {k: v.copy() for k, v in params.items()}, 0, 0
        else:
            wait += 1
            lr_wait += 1
            if lr_wait >= cfg.lr_patience:
                opt.lr, lr_wait = max(opt.lr * 0.5, cfg.min_lr), 0
            if wait >= cfg.patience:
                break
    return (best_params if best_params is not None else params), history


def dumps(params: dict, cfg: Config, extra: dict | None = None) -> str:
    """Serialise weights and settings as JSON text for the model store."""
    body = {"config": {**cfg.__dict__, "units": list(cfg.units)},
            "weights": {k: v.tolist() for k, v in params.items()}}
    if extra:
        body.update(extra)
    return json.dumps(body)


def loads(text: str):
    body = json.loads(text)
    conf = dict(body["config"])
    conf["units"] = tuple(conf["units"])
    params = {k: np.asarray(v, dtype=float) for k, v in body["weights"].items()}
    return params, Config(**conf), body
