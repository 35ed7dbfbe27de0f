"""The staging models on the hand-checked shop."""

from golden import AS_OF, NOW, TABLES
from shop_tables import frame

from emporium.plans import staging


def test_staging_models_give_hand_computed_rows(spark):
    users = staging.stg_users(frame(spark, "shop_users", TABLES["shop_users"]), AS_OF, NOW).collect()
    assert {r.user_id: (r.full_name, r.age, r.age_group) for r in users} == {
        1: ("Анна Иванова", 17, "Under 18"), 2: ("Борис Петров", 50, "36-50"), 3: ("Вера Сидорова", None, "Unknown"),
        4: ("Глеб Кузнецов", 51, "50+"), 5: ("Дина Орлова", 18, "18-25"), 6: ("Егор Смирнов", 26, "26-35")}
    products = staging.stg_products(frame(spark, "shop_products", TABLES["shop_products"]), NOW).collect()
    assert {r.product_id: r.price_category for r in products} == {1: "Budget", 2: "Standard", 3: "Luxury", 4: "Premium"}
    orders = staging.stg_orders(frame(spark, "shop_orders", TABLES["shop_orders"]), NOW).collect()
    assert {r.order_id: (r.order_date.day, r.order_hour, r.order_day_of_week, r.season) for r in orders} == {
        1: (22, 23, 0, "Winter"), 2: (28, 0, 6, "Winter"), 3: (22, 10, 0, "Winter"),
        4: (26, 12, 3, "Autumn"), 5: (26, 8, 3, "Autumn"), 6: (26, 18, 3, "Autumn")}
    items = staging.stg_order_items(frame(spark, "order_lines", TABLES["order_lines"]), NOW).collect()
    assert {(r.order_id, r.product_id): r.cleaned_quantity for r in items if r.quantity != r.cleaned_quantity or r.quantity is None} == {
        (3, 1): 1, (3, 3): None}
