-- Stocked goods with a known VAT rate.
select product_id, name, unit, vat_rate as rate, precision
from products
where kind = 1 and is_stocked and not is_recipe and not is_blocked and vat_rate is not null
