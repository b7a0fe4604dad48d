"""Role-based masking of personal data.

A policy has three parts, each a small table: the sensitivity tag of every
column (``class.kind``, e.g. ``pii.email``), the mask of every personal tag,
and the tags or tag patterns granted to every role. The policy is resolved
when the plan is built, so a governed view is one projection of built-in
expressions and no policy lookup happens per row.

A column is masked when its tag has a mask and that exact tag is not among
the role's grants; patterns such as ``pii.*`` do not lift a mask. Patterns
only decide, in ``granted_columns``, which other columns a role sees at all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custos.functions.masks import MASKS

TAG_KEY = "tag"


def tag_matches(tag: str | None, granted: str) -> bool:
    """True when a granted value covers a tag: ``x.*`` is a prefix, ``*`` is all."""
    if tag is None:
        return False
    if granted == "*":
        return True
    if granted.endswith(".*"):
        return tag.startswith(granted[:-1])
    return tag == granted


@dataclass(frozen=True)
class Policy:
    tags: Mapping[str, str]
    masks: Mapping[str, str]
    grants: Mapping[str, tuple[str, ...]]
    _lower: Mapping[str, str] = field(default_factory=dict, compare=False, repr=False)

    def __post_init__(self) -> None:
        for tag, mask in self.masks.items():
            if mask not in MASKS:
                raise ValueError(f"tag {tag!r} names unknown mask {mask!r}")
        for column, tag in self.tags.items():
            if tag and tag.startswith("pii.") and tag not in self.masks:
                raise ValueError(f"column {column!r} has the personal tag {tag!r}, which has no mask")
        object.__setattr__(self, "_lower", {k.lower(): v for k, v in self.tags.items()})

    @classmethod
    def from_frames(
        cls, column_tags: DataFrame, tag_masks: DataFrame, access_grants: DataFrame
    ) -> Policy:
        """Read the three policy tables; they are small and read once per job."""
        tags = {r["column_name"]: r["tag"] for r in column_tags.collect()}
        masks = {r["tag"]: r["mask"] for r in tag_masks.collect()}
        grants: dict[str, list[str]] = {}
        for r in access_grants.select("role", "granted").collect():
            values = grants.setdefault(r["role"], [])
            if r["granted"] not in values:
                values.append(r["granted"])
        return cls(tags, masks, {k: tuple(v) for k, v in grants.items()})

    @property
    def roles(self) -> tuple[str, ...]:
        return tuple(sorted(self.grants))

    def require_role(self, role: str | None) -> str:
        """The role if the policy knows it exactly, else ValueError."""
        if role not in self.grants:
            raise ValueError(f"unknown role {role!r}; known roles: {', '.join(self.roles)}")
        return role

    def tag_of(self, column: str) -> str | None:
        """A column's tag; names match case-insensitively, as Spark's do."""
        return self._lower.get(column.lower())

    def mask_of(self, column: str) -> str | None:
        tag = self.tag_of(column)
        return None if tag is None else self.masks.get(tag)

    def is_masked(self, column: str, role: str) -> bool:
        mask = self.mask_of(column)
        return mask is not None and self.tag_of(column) not in self.grants[role]

    def is_granted(self, column: str, role: str) -> bool:
        tag = self.tag_of(column)
        return any(tag_matches(tag, g) for g in self.grants[role])

    def shown(self, column: str, role: str) -> str:
        """'masked', 'clear' or 'hidden' for a column under a role."""
        if self.is_masked(column, role):
            return "masked"
        if self.mask_of(column) is not None or self.is_granted(column, role):
            return "clear"
        return "hidden"


def governed_column(policy: Policy, column: str, role: str) -> Column:
    """A column as the role may see it, under its own name."""
    if policy.is_masked(column, role):
        return MASKS[policy.mask_of(column)](F.col(column)).alias(column)
    return F.col(column)


def governed_view(df: DataFrame, policy: Policy, role: str) -> DataFrame:
    """Every row and column, personal columns masked for the role.

    An unknown role raises ValueError before any plan is built. No column is
    added or dropped and the column order is kept.
    """
    policy.require_role(role)
    return df.select(*[governed_column(policy, c, role) for c in df.columns])


def governed_by_role_column(
    df: DataFrame,
    policy: Policy,
    role_column: str,
    columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Mask ``columns`` per row, for the role named in ``role_column``.

    For each maskable column the roles that see it clear are known from the
    policy, so the per-row choice is a single ``CASE`` on the role.
    """
    out = []
    for c in columns:
        mask = policy.mask_of(c)
        if mask is None:
            out.append(F.col(c))
            continue
        clear_roles = [r for r in policy.roles if not policy.is_masked(c, r)]
        masked = MASKS[mask](F.col(c))
        if clear_roles:
            masked = F.when(F.col(role_column).isin(*clear_roles), F.col(c)).otherwise(masked)
        out.append(masked.alias(c))
    return df.select(*[F.col(k) for k in keep], F.col(role_column), *out)


def granted_columns(df: DataFrame, policy: Policy, role: str) -> DataFrame:
    """Only the columns a role sees: masked personal columns and granted ones.

    A column is kept when its tag has a mask (shown masked unless granted
    exactly) or when a grant pattern of the role covers its tag; other and
    untagged columns are dropped. Kept columns stay in order.
    """
    policy.require_role(role)
    kept = [c for c in df.columns if policy.shown(c, role) != "hidden"]
    return df.select(*[governed_column(policy, c, role) for c in kept])


def policy_matrix(column_tags: DataFrame, tag_masks: DataFrame, access_grants: DataFrame) -> DataFrame:
    """For every role and tagged column: its tag, mask, grant and how it is shown.

    The result is the product of roles and columns, so it is built as one.
    """
    tag = F.col("tag")
    roles = access_grants.groupBy("role").agg(F.collect_set("granted").alias("grants"))
    columns = column_tags.select("column_name", "tag").distinct().join(tag_masks.select("tag", "mask").distinct(), "tag", "left")
    covers = lambda g: (g == "*") | (g == tag) | (g.endswith(".*") & F.startswith(tag, F.left(g, F.length(g) - 1)))
    granted = F.coalesce(tag.isNotNull() & F.exists("grants", covers), F.lit(False))
    exact = F.coalesce(F.array_contains("grants", tag), F.lit(False))
    shown = (
        F.when(F.col("mask").isNotNull() & ~exact, "masked").when(F.col("mask").isNotNull() | granted, "clear").otherwise("hidden")
    )
    return roles.crossJoin(columns).select("role", "column_name", "tag", "mask", granted.alias("granted"), shown.alias("shown"))


def policy_check(column_tags: DataFrame, tag_masks: DataFrame) -> DataFrame:
    """Every tagged column with its mask, and whether it is valid: a ``pii.`` tag needs a known mask."""
    known = F.coalesce(F.col("mask").isin(*MASKS), F.lit(False))
    personal = F.coalesce(F.startswith("tag", F.lit("pii.")), F.lit(False))
    return (
        column_tags.select("column_name", "tag").join(tag_masks.select("tag", "mask").distinct(), "tag", "left")
        .select("column_name", "tag", "mask", (~personal | known).alias("valid"))
    )


def personal_text(column: str) -> Column:
    """A personal value as it is looked for in texts: in lower case, without white space around it."""
    return F.lower(F.regexp_replace(F.col(column).cast("string"), r"(?U)^\s+|\s+$", ""))


def occurs(value: Column, text: str) -> Column:
    """Whether a ``personal_text`` stands in a text, in any case, with no letter or digit directly before or after it."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])"), quoted, F.lit(r"(?![\p{L}\p{Nd}])"))
    return (value != "") & F.contains(F.lower(text), value) & F.regexp_like(F.lower(text), alone)


def free_text_leaks(reviews: DataFrame, policy: Policy) -> DataFrame:
    """Reviews whose public text repeats their own masked data: ``review_id, text_column, personal_column``.

    Public text is what the tag ``public.text`` marks. A value occurs when its
    trimmed text stands in the public text, in any case, with no letter or digit
    directly before or after it. No personal value is returned.
    """
    texts = [c for c in reviews.columns if policy.tag_of(c) == "public.text"]
    personal = [c for c in reviews.columns if policy.mask_of(c) is not None]

    def leak(text: str, column: str) -> Column:
        names = F.struct(F.lit(text).alias("text_column"), F.lit(column).alias("personal_column"))
        return F.when(occurs(personal_text(column), text), names)

    if not texts or not personal:
        return reviews.where(F.lit(False)).select("review_id", F.lit("").alias("text_column"), F.lit("").alias("personal_column"))
    found = F.array_compact(F.array(*[leak(t, c) for t in texts for c in personal]))
    return reviews.select("review_id", F.inline(found))


def with_tags(df: DataFrame, policy: Policy) -> DataFrame:
    """Record each column's tag in the schema, so written files carry it."""
    out = []
    for c in df.columns:
        tag = policy.tag_of(c)
        out.append(F.col(c).alias(c, metadata={TAG_KEY: tag}) if tag else F.col(c))
    return df.select(*out)
