"""Column expressions for customer data-quality rules.

Every rule is a built-in Spark expression, so it runs inside whole-stage
codegen and never returns null (a null input fails the rule explicitly).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business key of a customer record.
KEY = "customer_id"

# Fields compared between the two systems, in report order.
COMPARED_FIELDS = ("name", "email", "city", "status", "updated_at")

# The six customer columns, in table order (the surrogate id excluded).
CUSTOMER_COLUMNS = ("customer_id", "name", "email", "city", "status", "updated_at")

# Status values a customer record may carry.
ALLOWED_STATUSES = ("ACTIVE", "INACTIVE", "SUSPENDED")

# Email shape: exactly one '@' with text before it, no space, tab, LF, VT, FF
# or CR anywhere, and after the '@' a '.' that is neither first nor last.
# Written for Java regex with the six ASCII whitespace characters spelled out.
EMAIL_PATTERN = r"\A[^@ \t\n\x0B\f\r]+@[^@ \t\n\x0B\f\r]+\.[^@ \t\n\x0B\f\r]+\z"

# Issue types of the reconciliation log.
DUPLICATE = "DUPLICATE"
MISSING_IN_A = "MISSING_IN_A"
MISSING_IN_B = "MISSING_IN_B"
FIELD_MISMATCH = "FIELD_MISMATCH"
INVALID_RECORD = "INVALID_RECORD"
ISSUE_TYPES = (DUPLICATE, MISSING_IN_A, MISSING_IN_B, FIELD_MISMATCH, INVALID_RECORD)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the value is null or empty after stripping U+0020 spaces."""
    c = col(c)
    return c.isNull() | (F.btrim(c, F.lit(" ")) == F.lit(""))


def is_present(c: str | Column) -> Column:
    """True when the value is neither null nor blank (tab and no-break space count as text)."""
    return ~is_blank(c)


def email_well_formed(c: str | Column) -> Column:
    """True when the email matches the loose address shape; null gives false."""
    return F.coalesce(col(c).rlike(EMAIL_PATTERN), F.lit(False))


def email_ok(c: str | Column = "email") -> Column:
    return is_present(c) & email_well_formed(c)


def status_ok(c: str | Column = "status", allowed: Sequence[str] = ALLOWED_STATUSES) -> Column:
    return F.coalesce(col(c).isin(*allowed), F.lit(False))


@dataclass(frozen=True)
class Rule:
    """One data-quality rule: `fails()` builds a boolean column that is true on failure."""

    field: str
    reason: str
    fails: Callable[[], Column]


@dataclass(frozen=True)
class Spec:
    """What to reconcile: key columns, compared fields and ordered rules (first failure wins)."""

    keys: tuple[str, ...] = (KEY,)
    compare: tuple[str, ...] = COMPARED_FIELDS
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    @property
    def key(self) -> str:
        if len(self.keys) != 1:
            raise ValueError("this operator needs a single key column")
        return self.keys[0]


CUSTOMER = Spec(
    keys=(KEY,),
    compare=COMPARED_FIELDS,
    rules=(
        Rule("customer_id", "missing_customer_id", lambda: is_blank(KEY)),
        Rule("email", "missing_email", lambda: is_blank("email")),
        Rule("email", "malformed_email", lambda: ~email_well_formed("email")),
        Rule("status", "invalid_status", lambda: ~status_ok("status")),
    ),
)


def key_usable(spec: Spec = CUSTOMER, schema_types: dict[str, str] | None = None) -> Column:
    """A key is usable when every part is non-null and every string part is non-blank."""
    cond = F.lit(True)
    for k in spec.keys:
        if schema_types is not None and schema_types.get(k) != "string":
            cond = cond & F.col(k).isNotNull()
        else:
            cond = cond & is_present(k)
    return cond


def first_failure(spec: Spec = CUSTOMER) -> Column:
    """Struct(field, reason) of the first failed rule, or null when the row passes all rules."""
    expr = None
    for rule in spec.rules:
        hit = F.struct(F.lit(rule.field).alias("field"), F.lit(rule.reason).alias("reason"))
        expr = F.when(rule.fails(), hit) if expr is None else expr.when(rule.fails(), hit)
    if expr is None:
        return F.lit(None).cast("struct<field:string,reason:string>")
    return expr


def row_valid(spec: Spec = CUSTOMER) -> Column:
    """True when no rule other than the key rule fails (email and status rules for customers)."""
    cond = F.lit(True)
    for rule in spec.rules:
        if rule.field not in spec.keys:
            cond = cond & ~rule.fails()
    return cond


def as_text(c: str | Column) -> Column:
    """Render a value as text; timestamps come out as yyyy-MM-dd HH:mm:ss[.fraction without trailing zeros]."""
    return col(c).cast("string")


def customer_key(n: str | Column) -> Column:
    """Format a number as a customer key of at least five digits, e.g. 42 -> CUST-00042."""
    return F.format_string("CUST-%05d", col(n))
