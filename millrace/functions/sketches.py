"""Sketches for approximate distinct counts in fixed memory."""

# 2**14 registers: a standard error of about 0.8% in 16 KB.
PRECISION_BITS = 14


def distinct_sketch(expr: str) -> str:
    """Build the SQL aggregate for a HyperLogLog sketch of the non-null values of the SQL expression ``expr``.

    Values are hashed first because the sketch does not support floats and ignores empty strings.
    """
    return (
        f"hll_sketch_agg(if({expr} is null, null, xxhash64({expr})), {PRECISION_BITS})"
    )
