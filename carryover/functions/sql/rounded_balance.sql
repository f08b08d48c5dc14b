-- A balance's value at `rounding` places, halves away from zero, worked out in integers.
CASE WHEN rounding IS NOT NULL THEN
    (sign(${exact_balance}) * ${rounding_step} * (
        (translate(${exact_balance}::VARCHAR, '-.', '')::HUGEINT + ${rounding_step} // 2)
        // ${rounding_step}
    ))::DECIMAL(30, 0) * 0.00000001::DECIMAL(8, 8)
END::DECIMAL(30, 8)
