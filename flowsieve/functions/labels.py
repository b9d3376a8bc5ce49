"""Normalise and classify free-text flow labels."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, substring, upper, when

# Labels for benign traffic. Any other value, including null, counts as an attack.
BENIGN_LABELS = ("BENIGN", "NORMAL", "BENIGNO")

# Characters with the Unicode White_Space property. By default, Spark's trim only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_VISIBLE_ASCII = ("!", "~")


def attack_type(label: Column | str = "label") -> Column:
    """Return the trimmed, upper-case label, or an empty string if it is null.

    Trimming costs several times as much as reading a label, so it is skipped when not needed.
    """
    starts_visible, ends_visible = (
        substring(label, pos, 1).between(*_VISIBLE_ASCII) for pos in (1, -1)
    )
    trimmed = upper(btrim(label, lit(WHITE_SPACE)))
    return when(starts_visible & ends_visible, upper(label)).otherwise(
        coalesce(trimmed, lit(""))
    )


def is_benign_as_written(label: Column | str = "label") -> Column:
    """Check for a benign label without trimming. Padded labels return false; null returns null."""
    return upper(label).isin(*BENIGN_LABELS)


def is_attack(label: Column | str = "label") -> Column:
    """Return true unless the normalised label is in ``BENIGN_LABELS``. Never returns null."""
    is_benign = attack_type(label).isin(*BENIGN_LABELS)
    return when(is_benign_as_written(label), False).otherwise(~is_benign)


@dataclass(frozen=True)
class ClassNames:
    """Output names for the benign and attack classes."""

    benign: str = "BENIGN"
    attack: str = "ATTACK"

    def __post_init__(self) -> None:
        if self.benign == self.attack:
            raise ValueError("The two classes need different names")

    def name(self, attack_flag: Column) -> Column:
        """Map a boolean attack flag to its class name."""
        return when(attack_flag, self.attack).otherwise(self.benign)

    def of_label(self, label: Column | str = "label") -> Column:
        """Map a free-text label to its class name."""
        return self.name(is_attack(label))


CLASSES = ClassNames()
AUDIT_CLASSES = ClassNames(attack="MALICIOUS")
