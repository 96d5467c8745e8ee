SELECT request_id, ip, network
FROM requests
JOIN (VALUES ('10.0.0.0/8', 167772160, 184549375), ('100.64.0.0/10', 1681915904, 1686110207),
             ('172.16.0.0/12', 2886729728, 2887778303), ('192.168.0.0/16', 3232235520, 3232301055)
     ) internal (network, low, high) ON ip_num BETWEEN low AND high
