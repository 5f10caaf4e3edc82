-- Cleaned identifiers and contact names per party.
select party_id,
       replace(replace(tax_id, ' ', ''), '-', '') as clean_tax_id,
       replace(replace(account, ' ', ''), '-', '') as clean_account,
       case when trim(coalesce(contact, '')) <> '' and strpos(contact, ' ') > 0
            then substr(contact, 1, strpos(contact, ' ') - 1) end as first_name,
       case when trim(coalesce(contact, '')) <> '' and strpos(contact, ' ') > 0
            then substr(contact, strpos(contact, ' ') + 1) end as last_name,
       case when trim(coalesce(email, '')) <> '' then email end as email,
       case when trim(coalesce(phone, '')) <> '' then phone end as phone
from parties
