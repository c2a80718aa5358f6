"""Job settings: the slice of the cube, the ledger year and the rule vocabulary.

Everything a finance team would change between runs lives in one frozen
object, so a plan never hard-codes an entity, a year or a label.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Portuguese three-letter month captions used in plan-snapshot names, January to December.
MONTH_ABBREVIATIONS = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Revenue natures that become report columns: (cube nature label, column name).
NATURE_COLUMNS = (
    ("Contribuição Nacional de Programas", "contribuicao_nacional_programas"),
    ("Convênios, Parcerias e Auxílios", "convenios_parcerias_auxilios"),
    ("Empresas Atendidas", "empresas_atendidas"),
    ("Receita de Serviços Prestados", "receita_servicos_prestados"),
    ("Rend. Aplicações Financeiras", "rend_aplicacoes_financeiras"),
    ("Outros Ingressos Operacionais", "outros_ingressos_operacionais"),
)

# Nature columns that hold project-level totals and are zeroed off carrier rows.
MASKED_NATURES = ("contribuicao_nacional_programas", "convenios_parcerias_auxilios", "empresas_atendidas")

# Rule labels as finance writes them in the project -> rule table.
PROPORTIONAL_RULES = ("100% CSN", "CI Único")
FULL_RULES = ("100% CSN Total",)
PASSTHROUGH_RULES = ("CCTF", "100% CONV", "100% EB")
KNOWN_RULES = PROPORTIONAL_RULES + FULL_RULES + PASSTHROUGH_RULES
DEFAULT_RULE = "Outra Regra"

# Month used when a query runs without an explicit month.
DEFAULT_MONTH = 6


@dataclass(frozen=True)
class JobConfig:
    """Parameters of the monthly apportionment job."""

    entity_id: int = 26
    year: int = 2025
    leaf_code_length: int = 16
    cc_key_length: int = 16
    expense_kind: str = "despesa"
    revenue_kind: str = "receita"
    default_rule: str = DEFAULT_RULE
    natures: tuple[tuple[str, str], ...] = NATURE_COLUMNS
    masked_natures: tuple[str, ...] = MASKED_NATURES
    proportional_rules: tuple[str, ...] = PROPORTIONAL_RULES
    full_rules: tuple[str, ...] = FULL_RULES
    known_rules: tuple[str, ...] = KNOWN_RULES
    close_day: int = 5
    audit_projects: tuple[str, ...] | None = field(default=None)

    @property
    def first_period(self) -> int:
        return self.year * 100 + 1

    @property
    def last_period(self) -> int:
        return self.year * 100 + 12

    @property
    def nature_columns(self) -> list[str]:
        return [name for _, name in self.natures]

    @property
    def masked_columns(self) -> list[str]:
        return list(self.masked_natures) + [
            "project_revenue",
            "project_budget",
            "project_spent_month",
            "project_spent_ytd",
        ]


def check_month(month: int) -> int:
    """Reject a month outside 1-12 before any work is planned."""
    if isinstance(month, bool) or not isinstance(month, int) or not 1 <= month <= 12:
        raise ValueError(f"month must be an integer from 1 to 12, got {month!r}")
    return month


def check_months(months) -> list[int]:
    """Validate and de-duplicate a collection of months, keeping calendar order."""
    checked = sorted({check_month(m) for m in months})
    if not checked:
        raise ValueError("at least one month is required")
    return checked
