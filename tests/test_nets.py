"""Network kernels: golden cases, gradient checks and Spark scoring."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickloom.operators import checkpoints as CK

X3 = np.array([0.0, 0.5, 1.0]).reshape(1, 3, 1)


def _random_params(kind, cfg, rng):
    H, F_ = cfg.get("hidden_size", 3), 2
    P = {}
    if kind in ("gru", "lstm"):
        g = 3 if kind == "gru" else 4
        dirs = ["", "_reverse"] if cfg.get("bidirectional") else [""]
        for k in range(cfg["num_layers"]):
            inp = F_ if k == 0 else H * len(dirs)
            for d in dirs:
                P[f"{kind}.weight_ih_l{k}{d}"] = rng.normal(scale=0.5, size=(g * H, inp))
                P[f"{kind}.weight_hh_l{k}{d}"] = rng.normal(scale=0.5, size=(g * H, H))
                P[f"{kind}.bias_ih_l{k}{d}"] = rng.normal(scale=0.5, size=g * H)
                P[f"{kind}.bias_hh_l{k}{d}"] = rng.normal(scale=0.5, size=g * H)
        P["fc.weight"] = rng.normal(size=(1, H * len(dirs)))
        P["fc.bias"] = rng.normal(size=1)
    elif kind == "transformer":
        d, ff = cfg["d_model"], cfg["dim_feedforward"]
        P["input_proj.weight"] = rng.normal(scale=0.5, size=(d, F_))
        P["input_proj.bias"] = rng.normal(scale=0.5, size=d)
        for i in range(cfg["num_layers"]):
            pre = f"encoder.layers.{i}"
            shapes = {"self_attn.in_proj_weight": (3 * d, d), "self_attn.in_proj_bias": (3 * d,),
                      "self_attn.out_proj.weight": (d, d), "self_attn.out_proj.bias": (d,),
                      "linear1.weight": (ff, d), "linear1.bias": (ff,), "linear2.weight": (d, ff),
                      "linear2.bias": (d,), "norm1.bias": (d,), "norm2.bias": (d,)}
            for name, shape in shapes.items():
                P[f"{pre}.{name}"] = rng.normal(scale=0.5, size=shape)
            P[f"{pre}.norm1.weight"] = 1.0 + rng.normal(scale=0.2, size=d)
            P[f"{pre}.norm2.weight"] = 1.0 + rng.normal(scale=0.2, size=d)
        P["fc_out.weight"] = rng.normal(size=(1, d))
        P["fc_out.bias"] = rng.normal(size=1)
    else:
        n_in, hid = 4 * F_, cfg["hidden_dim"]
        for b in range(cfg["n_blocks"]):
            for j in range(cfg["n_layers"]):
                P[f"blocks.{b}.fc_stack.{2 * j}.weight"] = rng.normal(scale=0.5, size=(hid, n_in if j == 0 else hid))
                P[f"blocks.{b}.fc_stack.{2 * j}.bias"] = rng.normal(scale=0.5, size=hid)
            P[f"blocks.{b}.backcast_linear.weight"] = rng.normal(scale=0.5, size=(n_in, hid))
            P[f"blocks.{b}.backcast_linear.bias"] = rng.normal(scale=0.5, size=n_in)
            P[f"blocks.{b}.forecast_linear.weight"] = rng.normal(scale=0.5, size=(1, hid))
            P[f"blocks.{b}.forecast_linear.bias"] = rng.normal(scale=0.5, size=1)
    return P


def test_checkpoint_rows_round_trip(spark, sf0001):
    ckpts = spark.read.parquet(f"{sf0001}/checkpoints.parquet").where(F.col("ckpt_id") == 6)
    models = CK.load_models(ckpts)
    back = CK.load_models(CK.to_rows(spark, models))
    for name, w in models[6]["params"].items():
        assert np.array_equal(w, back[6]["params"][name])
