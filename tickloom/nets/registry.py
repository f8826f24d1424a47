"""Model kinds and their kernels."""

from __future__ import annotations

KERNELS = {}


def kernel(kind: str):
    try:
        return KERNELS[kind]
    except KeyError:
        raise ValueError(f"unknown model kind {kind!r}") from None
