"""Aggregate expressions for forecast error metrics."""


def mean_absolute_error(actual: str, forecast: str) -> str:
    """Build the mean absolute error (MAE) aggregate."""
    return f"avg(abs({actual} - {forecast}))"


def error_metrics(
    actual: str = "actual", forecast: str = "prediction", prefix: str = ""
) -> dict[str, str]:
    """Build ``mae``, ``rmse`` and ``mape``. MAPE is a percentage over non-zero actuals, infinite if there are none."""
    error = f"({actual} - {forecast})"
    return {
        f"{prefix}mae": mean_absolute_error(actual, forecast),
        f"{prefix}rmse": f"sqrt(avg({error} * {error}))",
        f"{prefix}mape": f"coalesce(100 * avg(abs(try_divide({error}, {actual}))), double('inf'))",
    }
