"""A small hand-computed shop, made up for the tests.

Every name, e-mail, tax number and address below is invented. Rows are in
source order; `_seq` is their position.
"""

import datetime as dt

from shopstar.schemas import RAW_CARTS, RAW_PRODUCTS, RAW_USERS


def user(seq, uid, first, last, gender, city, state, email=None, username=None, cpf=None, cnpj=None):
    return (
        uid, first, last, "", 30, gender, email or f"user{uid}@example.test", f"+55 11 9000-000{uid}",
        username or f"user{uid}", "secret", "1990-1-1", 170.0, 70.0, cpf or f"cpf{uid}", cnpj or f"cnpj{uid}",
        (city, state, "Brazil"), None, None, None, None, None, None, None, "user", seq,
    )


USERS = [
    user(0, 1, " ana", "SILVA", "F", "Recife", "PE"),
    user(1, 2, "joão pedro", "souza", " m", "Campinas", "SP"),
    # Same e-mail, username, cpf and cnpj as user 1: a re-delivery.
    user(2, 3, "Ana", "Silva", "f", "Recife", "PE", email="user1@example.test", username="user1",
         cpf="cpf1", cnpj="cnpj1"),
    user(3, 4, "Sam", "O'Neil", "other", "Natal", "RN"),
]


def product(seq, pid, title, brand, price, rating, minimum):
    return (
        pid, title, f"{title} description", "home", brand, f"SKU-{pid}", price, 10.0, rating, 5, 1.0, minimum,
        "1 year", "ships fast", "In Stock", "30 days", f"https://img.example.test/{pid}.webp", seq,
    )


PRODUCTS = [
    product(0, 10, "Lamp", "Acme", 12.00, 4.5, 1),
    product(1, 11, "Desk", "Bolt", 99.90, 3.0, 2),
    product(2, 12, "Rice", None, 2.50, 5.0, 1),
    product(3, 13, "Chair", "Bolt", 40.00, 5.5, 5),
]

ARRIVED = dt.datetime(2024, 4, 10, 12, 0, 0)


def cart(seq, cid, user_id, date, lines):
    qty = sum(q for _, _, q in lines)
    total = float(sum(p * q for _, p, q in lines))
    return (
        cid, user_id, [(pid, price, q) for pid, price, q in lines], total, total, len(lines), qty, date,
        ARRIVED + dt.timedelta(hours=seq), seq,
    )


CARTS = [
    cart(0, 100, 1, "1709596800", [(10, 10.00, 2), (11, 99.90, 2)]),
    cart(1, 101, 1, "05/03/2024", [(10, 9.00, 7), (12, 2.50, 4)]),
    cart(2, 102, 2, "2024-04-01T23:30:00Z", [(10, 10.00, 3)]),
    cart(3, 103, 2, "2024-04-02", [(10, 10.00, 1), (11, 99.90, 1)]),
    cart(4, 104, 2, "2024-04-03", [(13, 40.00, 1)]),
    cart(5, 105, 1, "31/02/2024", [(10, 10.00, 1)]),
    cart(6, 106, None, "2024-04-04", [(10, 10.00, 1)]),
]

# A cart of user 4, whom the last-name rule removes.
ORPHAN_CART = cart(7, 107, 4, "2024-04-05", [(10, 10.00, 1)])


def frames(spark, carts=CARTS, users=USERS):
    return (
        spark.createDataFrame(users, RAW_USERS),
        spark.createDataFrame(PRODUCTS, RAW_PRODUCTS),
        spark.createDataFrame(carts, RAW_CARTS),
    )
