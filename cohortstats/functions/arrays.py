"""Per-row statistics on numeric arrays. Null elements are ignored and no shuffle is needed."""


def array_value_count(values: str) -> str:
    """Return the number of non-null elements, or 0 for a null array."""
    return f"bigint(coalesce(array_size(array_compact({values})), 0))"


def array_median(values: str) -> str:
    """Return the median (the mean of the middle two for an even count), or null if empty."""
    lower = "get(sorted, int((array_size(sorted) - 1) div 2))"
    upper = "get(sorted, int(array_size(sorted) div 2))"
    return _with_sorted_array(values, f"double({lower}) / 2 + double({upper}) / 2")


def array_mode(values: str) -> str:
    """Return the mode as a struct of ``value`` and ``count``, breaking ties by smallest value.

    An empty array yields a null value and a count of 0.
    """
    run_length = "if(item = seen.latest, seen.streak + 1, 1L)"
    mode_expr = f"""
        aggregate(
            coalesce(sorted, array()),
            named_struct(
                'latest', get(sorted, 0), 'streak', 0L, 'value', get(sorted, 0), 'count', 0L),
            (seen, item) -> named_struct(
                'latest', item,
                'streak', {run_length},
                'value', if({run_length} > seen.count, item, seen.value),
                'count', greatest({run_length}, seen.count)),
            seen -> named_struct('value', seen.value, 'count', seen.count))
    """
    return _with_sorted_array(values, mode_expr)


def _with_sorted_array(values: str, expr: str) -> str:
    """Evaluate ``expr`` with ``sorted`` bound to the sorted non-null elements, sorting once."""
    return f"transform(array(sort_array(array_compact({values}))), sorted -> {expr})[0]"
