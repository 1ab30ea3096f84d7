min($1) + to_microseconds(
    (epoch_us(max($1)) - epoch_us(min($1))) // 2
    + ((epoch_us(max($1)) - epoch_us(min($1))) % 4 = 3)::INT)
