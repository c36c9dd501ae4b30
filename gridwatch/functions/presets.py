"""Default configuration of the accounting watch: watched column, field aliases,
routing rules and notice templates.  Everything here is plain data that the
jobs compile into Column expressions, so another deployment can pass its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Header of the watched command column ("to the accountant's chat").
WATCHED_COLUMN = "Бухгалтеру в чат"

# Header spellings of the invoice-number column, in lookup order.
INVOICE_ALIASES = ("Номер счета", "Номер счёта", "№ счета", "№ Счета", "Счет №")

# Business fields and their header aliases, first non-empty alias wins.
HARMONIZED_FIELDS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("invoice", INVOICE_ALIASES),
    ("date", ("Дата",)),
    ("client", ("Клиент", "Заказчик")),
    ("manager", ("Менеджер",)),
    ("service", ("Наименование услуги", "Транспорт")),
    ("route", ("Маршрут", "Адрес доставки")),
    ("address", ("Адрес доставки",)),
    ("goods", ("Услуга/товар", "Услуга товар")),
    ("price", ("Цена клиенту", "Цена Клиенту")),
    ("quantity", ("Кол-во", "Количество")),
    ("unit", ("ед. изм.", "Единица измерения")),
    ("total", ("Сумма клиенту",)),
)

# Notice field lists: (printed label, header aliases), in output order.
FULL_EIGHT = (
    ("Дата", ("Дата",)),
    ("Заказчик", ("Заказчик", "Клиент")),
    ("Транспорт", ("Транспорт", "Наименование услуги")),
    ("Маршрут", ("Маршрут", "Адрес доставки")),
    ("Цена Клиенту", ("Цена клиенту", "Цена Клиенту")),
    ("Количество", ("Кол-во", "Количество")),
    ("Единица измерения", ("ед. изм.", "Единица измерения")),
    ("Менеджер", ("Менеджер",)),
)
IP_SEVEN = FULL_EIGHT[:-1]
UPD_TO_INVOICE = (
    ("Счет", INVOICE_ALIASES),
    ("Дата", ("Дата",)),
    ("Менеджер", ("Менеджер",)),
)
LEGACY_UPD = (
    ("Дата", ("Дата",)),
    ("Клиент", ("Клиент", "Заказчик")),
    ("Менеджер", ("Менеджер",)),
    ("Номер счета", INVOICE_ALIASES),
)
DEFAULT_FIELDS = LEGACY_UPD + (
    ("Адрес доставки", ("Адрес доставки",)),
    ("Услуга/товар", ("Услуга/товар", "Услуга товар")),
    ("Наименование услуги", ("Наименование услуги", "Транспорт")),
    ("ед. изм.", ("ед. изм.",)),
    ("Цена клиенту", ("Цена клиенту",)),
    ("Кол-во", ("Кол-во",)),
    ("Сумма клиенту", ("Сумма клиенту",)),
)


@dataclass(frozen=True)
class Template:
    name: str
    fields: tuple[tuple[str, tuple[str, ...]], ...]
    brand: bool = False


# Templates in routing order; the rules live in operators.render.route_template.
TEMPLATES: tuple[Template, ...] = (
    Template("upd_to_invoice", UPD_TO_INVOICE, brand=True),
    Template("ip_seven", IP_SEVEN),
    Template("full_eight", FULL_EIGHT),
    Template("legacy_upd", LEGACY_UPD, brand=True),
    Template("default", DEFAULT_FIELDS),
)

# Routing keywords: the tail of an "УПД к Счету" command once spaces and
# commas are removed, the sole-trader prefix, and the transfer-document and
# invoice words (Cyrillic and Latin).
UPD_TO_INVOICE_SUFFIX = "упдксчету"
IP_PREFIX = "ип"
UPD_WORDS = ("упд", "upd")
INVOICE_WORD = "счет"
CYRILLIC_UPD = "упд"

# Words that mark a chat message as an accounting notice: client, date, and
# either spelling of "invoice number".
NOTICE_WORDS_ALL = ("Клиент", "Дата")
NOTICE_WORDS_ANY = ("Номер счета", "Номер счёта")


@dataclass(frozen=True)
class ChangePolicy:
    """How the change detector treats first loads, repeats and catch-up floods."""

    bootstrap_send: bool = False
    every_poll: bool = False
    catchup_threshold: int = 15


# Policies that a backtest compares: the current one, and one change to it at a time.
BACKTEST_POLICIES: tuple[tuple[str, ChangePolicy], ...] = (
    ("current", ChangePolicy()),
    ("bootstrap_send", ChangePolicy(bootstrap_send=True)),
    ("every_poll", ChangePolicy(every_poll=True)),
    ("no_catchup", ChangePolicy(catchup_threshold=0)),
)


@dataclass(frozen=True)
class WatchConfig:
    watched_column: str = WATCHED_COLUMN
    policy: ChangePolicy = field(default_factory=ChangePolicy)
    brand: str = ""


# Settings under consideration, for comparison with the current ones: the firm's name on every notice, and no catch-up.
PLANNED_CONFIG = WatchConfig(brand="Наша фирма", policy=ChangePolicy(catchup_threshold=0))
