"""Business rules of the warehouse, kept as plain values so jobs can take them as parameters."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# Contract status labels as the CRM writes them, and the fact column each one feeds.
STATUS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Aguardando Conexão", "aguardando_conexao"),
    ("Cancelado", "cancelado"),
    ("Conectado/Ativo", "conectado_ativo"),
    ("Conectado/Inadimplente Parcial", "conectado_inadimplente_parcial"),
    ("Conectado/Inadimplente Total", "conectado_inadimplente_total"),
    ("Inadimplente", "inadimplente"),
    ("Pausado", "pausado"),
)
STATUS_LABELS: tuple[str, ...] = tuple(label for label, _ in STATUS_COLUMNS)

# Status columns that count as active customers.
ACTIVE_STATUS_COLUMNS: tuple[str, ...] = (
    "conectado_ativo",
    "conectado_inadimplente_parcial",
    "conectado_inadimplente_total",
    "inadimplente",
)

# Customer extract: names and cities containing these texts (any case) are house or test
# accounts and are left out.
EXCLUDED_NAME_PATTERNS: tuple[str, ...] = ("MASTER", "RBC")
EXCLUDED_CITY_PATTERNS: tuple[str, ...] = ("TESTE",)

# Customer staging: pseudo regions and cities dropped after the pivot, by exact raw text.
EXCLUDED_REGIONS: tuple[str, ...] = ("ALUGUEIS", "AXIS", "INATIVO")
EXCLUDED_CITIES: tuple[str, ...] = ("ALUGUEIS", "AXIS TELECOM", "SAO TOME DAS LETRAS")

# Taxpayer types.
TAX_TYPES: tuple[str, ...] = ("CPF", "CNPJ")
PERSON_MAX_DIGITS = 11

# Ledger city spellings replaced after normalisation (whole values).
LEDGER_CITY_ALIASES: dict[str, str] = {
    "BETIM REGIONAL": "BETIM",
    "DIVINOPOLIS REGIONAL": "DIVINOPOLIS",
    "ITAJUBA REGIONAL": "ITAJUBA",
    "ITAUNA REGIONAL": "ITAUNA",
    "LAVRAS REGIONAL": "LAVRAS",
    "PASSOS REGIONAL": "PASSOS",
    "SAO PAULO": "TAUBATE",
    "SAO PAULO REGIONAL": "TAUBATE",
    "SAPUCAI MIRIM": "SAPUCAI-MIRIM",
    "UNAI REGIONAL": "UNAI",
    "VARGINHA REGIONAL": "VARGINHA",
    "MONTES CLAROS REGIONAL": "MONTES CLAROS",
}

# Ledger cities known to be absent from the warehouse; their unmatched rows are dropped.
LEDGER_KNOWN_UNMATCHED_CITIES: tuple[str, ...] = (
    "CONGONHAL", "SAO TOME DAS LETRAS", "CAXAMBU", "AXIS TELECOM",
)

# Portuguese month names, January first.
MONTH_NAMES: tuple[str, ...] = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

# The four account dimensions stacked in dim_contabil, in fact-key order.
ACCOUNT_DIMENSIONS: tuple[tuple[str, str], ...] = (
    ("item", "id_item"),
    ("natureza", "id_natureza"),
    ("detalhe", "id_detalhe"),
    ("conta", "id_conta"),
)

# Income-statement natures as upper-cased member names.
REVENUE_NATURES: tuple[str, ...] = ("RECEITA",)
COST_NATURES: tuple[str, ...] = ("CUSTO", "DESPESA")

# Ledger text columns that are keys and never converted to numbers.
LEDGER_KEY_TEXT_COLUMNS: tuple[str, ...] = ("conta", "cidade_apos_rateio")

# Column names accepted for the warehouse dimensions' keys, first match wins.
REGION_KEY_ALIASES: tuple[str, ...] = ("id_regional", "id")
REGION_CRM_ALIASES: tuple[str, ...] = ("id_regional_imanager", "id_regional_imanage",
                                       "id_regional_imananger")
CITY_KEY_ALIASES: tuple[str, ...] = ("id_cidade", "id")
CITY_CRM_ALIASES: tuple[str, ...] = ("id_cidade_imanager", "id_cidade_imanage",
                                     "id_cidade_imananger")

# JDBC load batch size.
JDBC_BATCH_SIZE = 5000


@dataclass(frozen=True)
class Calendar:
    """The warehouse calendar: every day from ``start`` to ``end``, both included."""

    start: _dt.date = _dt.date(2020, 1, 1)
    end: _dt.date = _dt.date(2026, 12, 31)


DEFAULT_CALENDAR = Calendar()


@dataclass(frozen=True)
class CustomerRules:
    """Parameters of the customer-base job."""

    excluded_name_patterns: tuple[str, ...] = EXCLUDED_NAME_PATTERNS
    excluded_city_patterns: tuple[str, ...] = EXCLUDED_CITY_PATTERNS
    excluded_regions: tuple[str, ...] = EXCLUDED_REGIONS
    excluded_cities: tuple[str, ...] = EXCLUDED_CITIES
    status_columns: tuple[tuple[str, str], ...] = STATUS_COLUMNS
    deduplicate: bool = True
    calendar: Calendar = DEFAULT_CALENDAR


@dataclass(frozen=True)
class LedgerRules:
    """Parameters of the ledger job."""

    city_aliases: dict = field(default_factory=lambda: dict(LEDGER_CITY_ALIASES))
    known_unmatched_cities: tuple[str, ...] = LEDGER_KNOWN_UNMATCHED_CITIES
    calendar: Calendar = DEFAULT_CALENDAR
