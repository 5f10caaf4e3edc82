-- Seller section per till and version.
with tc as (
    select t.till_id, min(t.company_id) as company_id
    from (select company_id, unnest(till_ids) as till_id from companies where not is_deleted) t
    where t.till_id is not null group by t.till_id),
s as (
    select tc.till_id, coalesce(p.name1, c.name1) as name1, coalesce(p.name2, c.name2) as name2, c.name3,
           coalesce(p.city, c.city) as city, coalesce(p.street, c.street) as street, p.house_no, p.postcode,
           p.email, coalesce(p.phone, c.phone) as phone,
           replace(replace(coalesce(p.tax_id, c.tax_id), ' ', ''), '-', '') as tax_id,
           coalesce(p.country_code, 'PL') as country_code
    from tc join companies c on c.company_id = tc.company_id left join parties p on p.party_id = c.party_id)
select till_id, v.version, tax_id,
       nullif(concat_ws(' ', nullif(trim(name1), ''), nullif(trim(name2), ''), nullif(trim(name3), '')), '') as name,
       country_code,
       case when v.version = 1 then street end as street,
       case when v.version = 1 then house_no end as house_no,
       case when v.version = 1 then city end as city,
       case when v.version = 1 then postcode end as postcode,
       case when v.version = 2 then nullif(concat_ws(' ', nullif(trim(street), ''), nullif(trim(house_no), '')), '') end as address_1,
       case when v.version = 2 then nullif(concat_ws(' ', nullif(trim(postcode), ''), nullif(trim(city), '')), '') end as address_2,
       email, phone
from s cross join (values (1), (2)) v(version)
