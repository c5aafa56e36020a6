"""SQL fragments shared by the reference queries (DuckDB dialect)."""


def ratio_half_even_sql(num: str, den: str, places: int) -> str:
    """num / den to ``places`` decimals, half to even on the exact fraction."""
    scale = 10 ** places
    q = f"(CAST({num} AS BIGINT) * {scale} // ({den}))"
    r = f"(CAST({num} AS BIGINT) * {scale} % ({den}))"
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({q} + CASE WHEN 2 * {r} > ({den}) "
            f"OR (2 * {r} = ({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / {scale} END")
