xor(4294967295, list_reduce(
    list_prepend(
        4294967295,
        flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')])
    ),
    lambda crc, digit: xor(crc >> 1, 3988292384 * (xor(crc, digit) & 1))
))
