"""Rule-driven recoding of normalized category text into fixed vocabularies.

A ``RecodeRule`` is data: exact aliases, kept values, prefixes and the
defaults for null and unmatched values. ``recode`` turns a rule into one
``CASE WHEN`` chain, so recoding stays a native expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import UNKNOWN, _col


@dataclass(frozen=True)
class RecodeRule:
    aliases: dict[str, tuple[str, ...]] = field(default_factory=dict)
    prefixes: tuple[str, ...] = ()
    default: str = UNKNOWN
    null_value: str = UNKNOWN

    def outputs(self) -> list[str]:
        """Every value the rule can emit, sorted."""
        values = set(self.aliases) | set(self.prefixes) | {self.default, self.null_value}
        return sorted(values)


def _keep(*values: str) -> dict[str, tuple[str, ...]]:
    return {v: (v,) for v in values}


# Recoding of the crash preset, applied to normalized (stripped, upper-cased)
# text. Each entry maps an output level to the input spellings that give it.
CRASH_RECODE_RULES: dict[str, RecodeRule] = {
    "class": RecodeRule(prefixes=("ATROPELLO", "CHOQUE", "DESPISTE", "VOLCADURA"), default="ESPECIAL"),
    "zone": RecodeRule(aliases=_keep("RURAL", "URBANA")),
    "road_network": RecodeRule(aliases=_keep("NACIONAL", "DEPARTAMENTAL", "PROVINCIAL", "URBANO")),
    "road_type": RecodeRule(
        aliases={
            "CARRETERA": ("CARRETERA",),
            "AVENIDA": ("AVENIDA",),
            "CALLE": ("CALLE", "JIRÓN", "JIRON", "PASAJE", "ALAMEDA"),
            "EXPRESA": ("VIA EXPRESA", "AUTOPISTA"),
        },
        default="OTRO",
    ),
    "weather": RecodeRule(
        aliases={
            "DESPEJADO": ("DESPEJADO", "SOLEADO"),
            "NUBLADO": ("NUBLADO", "CIELO CUBIERTO", "PARCIALMENTE NUBLADO"),
            "LLUVIOSO": ("LLUVIOSO", "GRANIZADO", "NEVADO"),
            "NIEBLA": ("NIEBLA", "NEBLINA"),
        },
        default="OTRO",
    ),
    "road_feature": RecodeRule(
        aliases={
            "RECTO": ("TRAMO RECTO",),
            "CURVA": ("CURVA", "SINUOSA"),
            "INTERSECCION": ("INTERSECCION", "INTERSECCIÓN", "OVALO", "ÓVALO"),
            "ESTRUCTURA": ("PUENTE", "TUNEL", "TÚNEL", "PASE A DESNIVEL"),
        },
        default="OTRO",
    ),
    "road_profile": RecodeRule(aliases=_keep("PLANA", "INCLINADA")),
    "surface": RecodeRule(
        aliases={
            "PAVIMENTADA": ("ASFALTADA", "CONCRETO", "ADOQUINADO", "EMPEDRADO"),
            "AFIRMADO": ("AFIRMADO",),
            "TROCHA": ("TROCHA", "CASCAJO/RIPIO"),
        },
    ),
}

# Base-table column that feeds each recoded field.
CRASH_RECODE_SOURCES: dict[str, str] = {
    "class": "crash_class",
    "zone": "zone",
    "road_network": "road_network",
    "road_type": "road_type",
    "weather": "weather",
    "road_feature": "road_feature",
    "road_profile": "road_profile",
    "surface": "surface",
}


def recode(c, rule: RecodeRule) -> Column:
    """Apply a rule to an already normalized column."""
    x = _col(c)
    expr = F.when(x.isNull(), F.lit(rule.null_value))
    for level, spellings in rule.aliases.items():
        expr = expr.when(x.isin(list(spellings)), F.lit(level))
    for prefix in rule.prefixes:
        expr = expr.when(x.startswith(prefix), F.lit(prefix))
    return expr.otherwise(F.lit(rule.default))
