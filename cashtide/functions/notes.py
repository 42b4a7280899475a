"""Banknote arithmetic. In SQL templates, ``{c}`` is the placeholder for the denomination."""

from functools import reduce

from cashtide.schema import DENOMINATIONS


def per_denomination_columns(**templates: str) -> dict[str, str]:
    """Expand each named template into five ``<name>_<c>`` columns, one per denomination."""
    return {
        f"{name}_{c}": template.format(c=c)
        for name, template in templates.items()
        for c in DENOMINATIONS
    }


def any_denomination(template: str) -> str:
    """Check whether a condition holds for at least one denomination."""
    return f"({' OR '.join(f'({template.format(c=c)})' for c in DENOMINATIONS)})"


def explode_denominations(**templates: str) -> str:
    """Explode a row into five rows, with a ``denomination`` column and one column per named template."""
    fields = ", ".join(
        [
            "{c} AS denomination",
            *(f"{template} AS {name}" for name, template in templates.items()),
        ]
    )
    return f"inline(array({', '.join(f'struct({fields.format(c=c)})' for c in DENOMINATIONS)}))"


# For limit checks, cap note counts at a value that exceeds the limit but cannot cause an overflow.
_CAPPED_NOTE_COUNT = "least({notes}, 10000000000000000)"


def weighted_note_sum(
    weight: str = "{c}", notes: str = "notes_{c}", above: int = 0
) -> str:
    """Sum weighted note counts for denominations larger than ``above``. Weight by face value, or by 1 to count notes.

    Counts are capped, so use this only for limit checks. Use :func:`exact_total_weight` for reported totals.
    """
    term = f"{_CAPPED_NOTE_COUNT.format(notes=notes)} * {weight}"
    return f"({' + '.join([term.format(c=c) for c in DENOMINATIONS if c > above] or ['0'])})"


ORDER_VALUE = weighted_note_sum("{c}")


def exact_weight(weight: str = "{c}") -> str:
    """Build a template for one denomination's weighted note count; null on bigint overflow."""
    return f"try_multiply(bigint(notes_{{c}}), {weight})"


def exact_total_weight(weight: str = "{c}") -> str:
    """Sum all weighted counts; null on bigint overflow. Counts are non-negative, so no subtotal exceeds the total."""
    return reduce(
        "try_add({}, {})".format,
        (exact_weight(weight).format(c=c) for c in DENOMINATIONS),
    )


def trim_notes_to_limit(
    limit: str, notes: str = "notes_{c}", weight: str = "{c}"
) -> dict[int, str]:
    """Reduce note counts, smallest denomination first, until the order's weighted total is at most ``limit``.

    ``limit`` must evaluate to an integer. A denomination is reduced only after all smaller ones reach zero, so it
    keeps as many notes as fit in the capacity left by the larger ones.
    """

    def trim_denomination(c: int) -> str:
        remaining_capacity = (
            f"greatest(({limit}) - {weighted_note_sum(weight, notes, above=c)}, 0)"
        )
        return (
            f"least({notes.format(c=c)}, {remaining_capacity} div {weight.format(c=c)})"
        )

    return {c: trim_denomination(c) for c in DENOMINATIONS}
