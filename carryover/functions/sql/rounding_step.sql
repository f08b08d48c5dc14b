-- The unit of `rounding`, in hundred-millionths.
('1' || repeat('0', 8 - greatest(least(rounding, 8), -25)))::HUGEINT
