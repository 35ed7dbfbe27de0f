"""A hand-checked shop: six customers, five products, six orders and their lines.

Names and e-mail addresses are made up for the test. Rows break the source
constraints on purpose (a zero price, zero and NULL quantities, NULL e-mails).
"""

import datetime as dt
from decimal import Decimal as D

AS_OF = dt.date(2026, 2, 28)
NOW = dt.datetime(2026, 2, 28, 12, 0, tzinfo=dt.timezone.utc)

USERS = [
    (1, "Анна", "Иванова", "a@example.com", dt.date(2008, 2, 29)),
    (2, "Борис", "Петров", "b@example.com", dt.date(1976, 2, 28)),
    (3, "Вера", "Сидорова", None, None),
    (4, "Глеб", "Кузнецов", None, dt.date(1975, 2, 28)),
    (5, "Дина", "Орлова", "c@example.com", dt.date(2008, 2, 28)),
    (6, "Егор", "Смирнов", "d@example.com", dt.date(2000, 2, 28)),
]
PRODUCTS = [
    (1, "cable one", "cables", D("999.99"), "usb"),
    (2, "lamp", "lamps", D("5000.00"), None),
    (3, "cable two", "cables", D("5000.50"), "hdmi"),
    (4, "screen", "screens", D("20000.00"), "27 inch"),
    (5, "free cable", "cables", D("0.00"), None),
]
ORDERS = [
    (1, 1, dt.datetime(2026, 2, 22, 23, 59, 59), "Казань"),
    (2, 1, dt.datetime(2026, 2, 28, 0, 0, 0), "Казань"),
    (3, 2, dt.datetime(2026, 2, 22, 10, 0, 0), "Омск"),
    (4, 3, dt.datetime(2025, 11, 26, 12, 0, 0), None),
    (5, 5, dt.datetime(2025, 11, 26, 8, 30, 0), "Самара"),
    (6, 6, dt.datetime(2025, 11, 26, 18, 0, 0), "Пермь"),
]
LINES = [
    (1, 2, 2), (1, 4, 2), (1, 5, 3),
    (3, 1, 0), (3, 3, None),
    (4, 5, 1),
    (5, 3, 2),
    (6, 2, 1),
]
TABLES = {"shop_users": USERS, "shop_products": PRODUCTS, "shop_orders": ORDERS, "order_lines": LINES}
